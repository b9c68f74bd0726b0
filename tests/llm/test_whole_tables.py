"""The corpus queries on tables with null ids, null rows and clashing column names, and on empty ones.

All rows are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rillbill.llm import queries

TABLES = {
    "documents": ("doc_id long, text string, lang string, source string",
                  [(i, f"river stone cloud {i % 5} secret=abcdefgh", "en", "web") for i in range(30)]
                  + [(None, "a text without id", "en", None), (None, None, None, None)]),
    "labels": ("doc_id long, toxic int", [(i, i % 2) for i in range(20)] + [(None, 1), (25, None)]),
    "pages": ("page_id long, url string, html string",
              [(i, "http://e.example/", "<p>" + "text " * (20 + i % 3)) for i in range(12)]
              + [(None, None, "<p>" + "text " * 20), (None, None, None)]),
    "embeddings": ("vec_id long, embedding array<float>",
                   [(i, [float(i % 7), 1.0, float(i % 3)]) for i in range(40)]
                   + [(None, [9.0, 1.0, 5.0]), (None, None)]),
}
CLASHING = ("row", "shard", "slot", "rank", "order", "bucket", "block", "fingerprint", "spans", "label", "score", "place")
ONE_FOR_EACH = {
    queries.toxicity_scores: "documents", queries.document_languages: "documents", queries.document_secrets: "documents",
    queries.near_duplicate_documents: "documents", queries.document_shards: "documents",
    queries.mixed_documents: "documents", queries.archived_pages: "pages", queries.duplicate_embeddings: "embeddings",
}


@pytest.fixture(scope="module", params=["odd", "empty"])
def tables(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp(request.param)
    kept = {}
    for name, (schema, rows) in TABLES.items():
        kept[name] = rows if request.param == "odd" else []
        table = spark.createDataFrame(kept[name], schema).withColumns({each: F.lit("extra") for each in CLASHING})
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return str(folder), kept


@pytest.mark.parametrize("query", ONE_FOR_EACH, ids=lambda query: query.__name__)
def test_every_row_has_its_result(spark, tables, query):
    folder, kept = tables
    table = ONE_FOR_EACH[query]
    found = query(spark, folder).toPandas()
    key = TABLES[table][0].split()[0]
    ids = [row[0] for row in kept[table]]
    assert len(found) == len(ids)
    assert sorted(found[key].dropna()) == [each for each in ids if each is not None]


def test_vectors_without_id_are_no_neighbours(spark, tables):
    folder, kept = tables
    found = queries.nearest_embeddings(spark, folder).toPandas()
    assert len(found) == (2 * 20 if kept["embeddings"] else 0)
    assert found["vec_id"].notna().all() and found["query_id"].isin([0, 20]).all()
