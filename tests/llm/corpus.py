"""Small tables for the corpus preparation tests. All texts are made up."""

import random

DOCS = "doc_id long, text string, source string, size string"
WORDS = ["lorem", "ipsum", "dolor", "sit", "amet", "elit", "sed", "do", "magna", "é", "ut", "enim"]


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(50)) for _ in range(n))


def documents(spark, extra=()):
    """Texts with copies, near copies, shared passages, and odd rows; ``size`` clashes on purpose."""
    base, shared = prose(1, 200), prose(2, 60)
    near = base.split()
    near[100] = "changed"
    texts = [base, base, " ".join(near), prose(3, 80) + " " + shared, shared + " " + prose(4, 90),
             None, "", " \t\n", "two words", "TWO words", "x" * 1000, "ab" * 400, prose(5, 3000), *extra]
    rows = [(i, t, None if i % 4 == 3 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
