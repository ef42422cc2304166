"""Odd texts, made up for the tests: null, empty, blank, repeated, very long, and one with a shared passage."""

PASSAGE = " ".join(f"word{i}" for i in range(60))

ODD = [(1, None), (2, ""), (3, "One line"), (4, "one line"), (4, "one line"), (5, "x" * 70_000),
       (6, "a\n" * 3000), (7, PASSAGE), (8, f"start\n{PASSAGE}\nend"), (9, " \t\n"), (10, "É é <turn>")]
