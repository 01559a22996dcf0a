"""Token files against the tokenizers library, and the code itself."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadscope.llm import token_files
from roadscope.session import fresh_output_folder
from tests.llm.helpers import SCHEMA, documents
from tests.llm.test_tokens import odd_texts


def test_files_give_back_the_library_ids_in_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*odd_texts()[:1500], "ΟΔΥΣΣΕΥΣ Σ ΑΣ", "É é ﬁ", "<|startoftext|>a <|endoftext|>", *map("a{}b".format, map(chr, range(1, 0x250)))]
    docs = documents(spark, texts).orderBy(F.rand(1))
    out_dir = fresh_output_folder(spark, "test-token-files")
    token_files.write_token_files(token_files.token_ids(docs, path), out_dir)
    got = token_files.read_token_files(spark, out_dir).orderBy("id").collect()
    library = Tokenizer.from_file(path)
    expected = [[*e.ids, 1] for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [r.id for r in got] == list(range(len(texts)))
    assert [np.frombuffer(r.ids, np.uint32).tolist() for r in got] == expected
    assert [r.start for r in got] == np.cumsum([0, *map(len, expected)])[:-1].tolist()


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out_dir = fresh_output_folder(spark, "test-token-files")
    token_files.write_token_files(token_files.token_ids(spark.createDataFrame([], SCHEMA), path), out_dir)
    assert token_files.read_token_files(spark, out_dir).count() == 0


def test_codes_keep_their_limit_and_decode():
    rng = random.Random(1)
    for counts in ({5: 1}, {1: 1, 2: 1}, {i: 2**i for i in range(40)}, {i: rng.randrange(1, 10**6) for i in range(0, 9000, 3)}):
        lengths = token_files.code_lengths(counts)
        assert max(lengths.values()) <= token_files.LONGEST_CODE
        assert sum(2.0**-n for n in lengths.values()) <= 1
        ids = np.array(rng.choices([*counts], k=5000))
        payload, offsets = token_files.Encoder(lengths).encode(ids)
        assert token_files.Decoder(lengths).decode(payload, offsets, len(ids)).tolist() == ids.tolist()
