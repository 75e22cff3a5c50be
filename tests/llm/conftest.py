import os

import pytest
from tokenizers import Tokenizer

from clickmill.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.corpora import DOCUMENTS_SCHEMA


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token ids with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def table(spark, tmp_path_factory):
    """Return a factory for three-file Parquet tables, using the documents schema by default.

    Each name in `extra` adds a string column with the constant value "mine".
    """

    def make_table(rows, schema=DOCUMENTS_SCHEMA, extra=()):
        path = str(tmp_path_factory.mktemp("table") / "rows")
        rows = [(*row, *["mine"] * len(extra)) for row in rows]
        schema = ", ".join([schema, *(f"`{name}` string" for name in extra)])
        spark.createDataFrame(
            spark.sparkContext.parallelize(rows, 3), schema
        ).write.parquet(path)
        return spark.read.schema(schema).parquet(path)

    return make_table
