"""What the language model asks of the whole corpus. All texts are made up for the test."""

from __future__ import annotations

from fieldlake.llm import language_model


def test_shared_pairs_are_asked_for_once_in_a_block(spark):
    texts = [(i, "the cat saw the cat and the dog") for i in range(50)] + [(50, None), (51, "dog")]
    row = language_model.blocks(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)).collect()
    assert len(row) == 1
    block = language_model.Block(row[0]["lengths"], row[0]["words"], row[0]["hashes"])
    assert len(block.keys) == 5 + 6  # different words and pairs, however many texts have them
    assert sorted(block.uses) == [50] * 7 + [51] + [100] * 2 + [150]
