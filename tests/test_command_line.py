from starmart.__main__ import main


def test_generate_load_check(spark, scratch, capsys):
    assert main(["generate", "--out", f"{scratch}/src", "--scale", "0.001", "--seed", "2"]) == 0
    assert main(["load", "--sources", f"{scratch}/src", "--warehouse", f"{scratch}/wh", "--loaded-at", "2024-03-01 00:00:00"]) == 0
    assert "1200 fact rows" in capsys.readouterr().out
    assert main(["check", "--warehouse", f"{scratch}/wh"]) == 0
    assert len([line for line in capsys.readouterr().out.splitlines() if line.strip()]) == 32
