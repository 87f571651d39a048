import pytest
from pyspark.sql import functions as F

# Made-up rows for the tests: nulls, blanks, odd characters, ties, copies and near copies.
BASE = " ".join(f"word{i} the Of" for i in range(60))
LINE = "this line is long enough to count as repeated text"
ODD_TEXTS = [
    None, "", "   \n\t ", "x", "Ünï çödé 日本語 🙂🙂 <|endoftext|> don't", "a" * 3000, "9" * 3000, BASE, BASE, BASE.upper(),
    BASE.replace("word7 ", "other "), BASE.replace("word7 ", "other ").replace("word50 ", "last "), "one two", "ONE two",
    *[f"{LINE.upper() if i % 2 else '  ' + LINE}\nunique {i}\n{LINE}\r" for i in range(6)],
    "write to someone.else@mail.example.com or +1 (803) 555-0199, 12 4111111111111111, 10.0.0.256 10.0.0.25.7 a@b.c_d@e.f",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts with extra columns whose names operators use themselves."""
    rows = [(i, text, None, "s", None) for i, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.withColumns({name: F.lit("taken") for name in ("score", "digest", "content", "n", "id", "group", "lines")})


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
