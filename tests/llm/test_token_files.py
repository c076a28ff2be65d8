import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import ODD, SCHEMA, documents, prose
from wardlake.llm.token_files import read_token_files, token_folder, write_token_files

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("texts", [[*ODD, "a<|endoftext|>b", "a <|startoftext|> b", "it's é ́x y", *(prose(i, 50 * i) for i in range(30))], []])
def test_files_hold_what_the_tokenizer_gives(spark, texts):
    docs = documents(spark, texts) if texts else spark.createDataFrame([], SCHEMA)
    folder = token_folder(docs)
    found = sorted(map(tuple, read_token_files(write_token_files(docs, folder, TOKENIZER, 2), folder).collect()))
    tokenizer, start, expected = Tokenizer.from_file(TOKENIZER), 0, []
    for doc_id, text in enumerate(texts, 1):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected


def test_each_shard_is_read_by_a_task_of_its_own(spark):
    docs = documents(spark, [f"text {i}" for i in range(400)])
    folder = token_folder(docs)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several shards of a few texts each
    try:
        manifest = write_token_files(docs, folder, TOKENIZER, 2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert manifest.count() > 1
    tasks = read_token_files(manifest, folder).select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == manifest.count()
