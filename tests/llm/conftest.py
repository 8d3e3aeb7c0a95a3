import pytest

# Every row is made up for the tests: prose, odd texts, copies and a null.
PROSE = (
    "the quick brown fox jumps over the lazy dog while seven wise owls watch from the old oak tree "
    "and nobody in the village knows why the bells ring at noon on every second tuesday of the month"
)
WORDS = PROSE.split()
TEXTS = [
    PROSE,
    PROSE,
    PROSE + " again",
    " ".join(WORDS[:30]).upper() + "!",
    "x " + " ".join(reversed(WORDS)),
    None,
    "",
    "  \n\t ",
    "one",
    "one",
    "two words",
    "é中\U0001f600 it's  12 <|im_end|>\n",
    " ".join(WORDS[5:17]) + " new words follow here",
    " ".join(f"w{n}" for n in range(3000)),
    " ".join(f"w{n}" for n in range(2900)),
]


@pytest.fixture(scope="session")
def documents(spark):
    """Documents with a column whose name an operator also uses."""
    return spark.createDataFrame([(n, text, "kept") for n, text in enumerate(TEXTS)], "doc_id long, text string, score string")
