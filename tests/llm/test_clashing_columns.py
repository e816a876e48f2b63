"""Operators that return their caller's columns keep those named like their own working columns."""

import pytest

from corvid.llm.decision_lists import DecisionList, good_documents, quality_verdicts
from corvid.llm.decontamination import remove_contaminated
from corvid.llm.near_duplicates import drop_near_duplicates
from corvid.llm.resharding import reshard
from corvid.llm.site_boilerplate import remove_boilerplate

CLASHING = ("_id", "_host", "_common", "_left", "_words", "_lines", "_row", "_number", "_leaked", "_old", "_block", "_draw", "_at", "aside0")


@pytest.fixture(scope="module")
def docs(spark):
    texts = [" ".join(f"w{k * j % 97}" for j in range(1, 40)) for k in range(1, 9)]
    rows = [(k, text, "site") + tuple(f"{name} of {k}" for name in CLASHING) for k, text in enumerate(texts)]
    # A repeated row and a null text.
    return spark.createDataFrame([*rows, rows[0], (99, None, None, *[None] * len(CLASHING))], "doc_id long, text string, source string, " + ", ".join(f"`{name}` string" for name in CLASHING))


@pytest.mark.parametrize("operator", ["boilerplate", "verdicts", "good", "leaks", "duplicates", "shards"])
def test_callers_columns_come_back(spark, docs, operator):
    benchmark = spark.createDataFrame([(1, "none of these words is there")], "item_id long, text string")
    found = {
        "boilerplate": lambda: remove_boilerplate(docs, host="_host"),
        "verdicts": lambda: quality_verdicts(docs, DecisionList()),
        "good": lambda: good_documents(docs, DecisionList()),
        "leaks": lambda: remove_contaminated(docs, benchmark),
        "duplicates": lambda: drop_near_duplicates(docs),
        "shards": lambda: reshard(docs, "_old", 3),
    }[operator]()
    assert [name for name in found.columns if name in docs.columns] == docs.columns
    rows = found.collect()
    assert len(rows) == {"good": 9, "duplicates": 9}.get(operator, 10)
    for row in rows:
        assert all(row[name] == (None if row.doc_id == 99 else f"{name} of {row.doc_id}") for name in CLASHING)
