"""Messages between blocks and buckets, on texts made up for the test."""

import pyarrow as pa

from ordermill.llm import blocks
from ordermill.llm.repeats import measure_repeats


def test_blocks_of_a_row_send_one_message_to_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 10)
    texts = spark.createDataFrame([(i, f"text number {i}") for i in range(40)], "doc_id long, text string").coalesce(1)
    rows, _ = blocks.to_blocks(texts)
    assert rows.count() == 40 / blocks.BLOCKS_IN_ROW
    told = blocks.ask_buckets(rows, lambda t: ((bucket, str(t["doc_id"][0]).encode()) for bucket in (2, 1, 3)),
                              lambda messages: [m + b" of %d" % len(messages) for m in messages])
    assert {len(r.answers) for r in told.collect()} == {3}
    found = blocks.map_blocks(told, lambda t, answers: pa.table({"doc_id": t["doc_id"], "answers": [b",".join(answers).decode()]}),
                              "doc_id long, answers string").collect()
    assert sorted(map(tuple, found)) == [(i, ",".join([f"{i} of 40"] * 3)) for i in range(40)]


def test_repeats_are_the_same_in_small_blocks(spark, monkeypatch):
    passage = "a passage of more than fifty bytes that several of the texts have in common"
    texts = spark.createDataFrame([(i, f"{i * 7919} {passage[i % 5:]} {i * 104729}" * (1 + i % 3)) for i in range(60)] + [(60, None)],
                                  "doc_id long, text string").coalesce(2)
    whole = sorted(map(tuple, measure_repeats(texts).collect()))
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 300)
    assert sorted(map(tuple, measure_repeats(texts).collect())) == whole
    assert sum(r[2] > 0 for r in whole) > 50
