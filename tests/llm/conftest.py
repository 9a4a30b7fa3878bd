import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture
def documents(spark, tmp_path):
    """Write (doc_id, text) rows as a documents table and return its folder."""
    def write(rows, folder="data"):
        data = [(i, t, "en", "made", None if t is None else len(t)) for i, t in rows]
        spark.createDataFrame(data, SCHEMA).write.parquet(str(tmp_path / folder / "documents.parquet"))
        return str(tmp_path / folder)

    return write
