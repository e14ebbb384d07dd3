"""Tests that retrying a partially completed task (e.g. after executor loss) changes no results."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.comparing import bag
from tests.llm.samples import doc, documents, generate_text
from trendlens.llm.class_model import fit_class_model, score_documents
from trendlens.llm.line_chunks import remove_repeated_chunks
from trendlens.llm.sharding import shuffle_into_shards


def scores(docs):
    model = fit_class_model(
        docs, classes=4, single_words=10, ending_groups=8, carried_words=0
    )
    return score_documents(docs, model).select("doc_id", "n_known", F.round("score", 6))


@pytest.mark.parametrize(
    "operator",
    [scores, remove_repeated_chunks, lambda docs: shuffle_into_shards(docs, 3)],
)
def test_task_retry_returns_same_rows(spark, operator):
    @F.udf("boolean")
    def fail_first_attempt(doc_id):
        if doc_id == 7 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure that is made up for the test")
        return True

    docs = documents(spark, [doc(i % 20, generate_text(i % 25)) for i in range(30)])
    assert bag(operator(docs.filter(fail_first_attempt("doc_id")))) == bag(
        operator(docs)
    )
