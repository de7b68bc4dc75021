"""Spark reuses its Python workers, so pipeline steps must not leak state in them."""

import gc
import os

import pyarrow as pa

from tests.llm.samples import documents, generate_text
from tests.support import get_executed_plan
from tillbook.llm.execution import map_batches
from tillbook.llm.packing import pack_by_retrieval
from tillbook.llm.queries import TOKENIZER_FILE
from tillbook.llm.token_ids import TokenEncoder


def run_packing(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 50)) for doc_id in range(40)]
    )
    return pack_by_retrieval(
        docs_df, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def test_packing_does_not_leak_encoders_in_workers(spark):
    def count_encoders(batches):
        for _ in batches:
            encoder_count = sum(type(obj) is TokenEncoder for obj in gc.get_objects())
            yield pa.record_batch({"held": [encoder_count]})

    run_packing(spark).collect()
    probe_df = spark.range(16, numPartitions=16)
    assert {
        row.held for row in map_batches(probe_df, count_encoders, "held long").collect()
    } == {0}


def test_packing_does_not_start_extra_rdd_workers(spark):
    assert "ExistingRDD" not in get_executed_plan(run_packing(spark))
