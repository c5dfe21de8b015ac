"""Byte-pair encoding through tables of distinct words, and decoding by pieces.

A text is split into words; each distinct word is encoded once for as long as a
task's table holds it, and its ids are put at every position where the word stands.
One table for all tasks would encode less, but texts would have to move to meet the
ids of their rare words. Decoding looks each id up among the vocabulary's pieces.
Ids travel packed: four bytes each, little-endian.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.rows import key_type, read, texts

VOCABULARY = "byte_bpe_50k.json"
#: Unicode's white space. A byte-level vocabulary never joins across its start, nor
#: across the blank before a word, so these words can be encoded on their own.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: Words a task's table holds before it starts anew.
TABLE_WORDS = 400_000


def _vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _tokenizer(vocabulary: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pieces(vocabulary: str) -> list[bytes]:
    """The bytes of each id. Byte-level vocabularies write printable bytes as their
    own character and the others, in order, as the characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    byte_of = {chr(b if b in printable else next(others)): b for b in range(256)}
    content = json.loads(vocabulary)
    table = {i: bytes(byte_of[c] for c in piece) for piece, i in content["model"]["vocab"].items()
             if all(c in byte_of for c in piece)}
    table |= {t["id"]: t["content"].encode() for t in content["added_tokens"]}
    return [table.get(i, b"") for i in range(max(table) + 1)]


def encode_texts(docs: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (packed) of every row, as the vocabulary's own encoder
    gives them without added special tokens. A null text counts as an empty one."""
    vocabulary = _vocabulary(vocabulary_file)

    def encode(batches):
        tokenizer = _tokenizer(vocabulary)
        special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        around = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        table: dict[str, bytes] = {}

        def words(value: str) -> list[str]:
            if around and any(s in value for s in special):
                return [w for part in around.split(value)
                        for w in ([part] if part in special else WORD.findall(part))]
            return WORD.findall(value)

        for batch in batches:
            split = [words(value or "") for value in batch.column(1).to_pylist()]
            if len(table) > TABLE_WORDS:
                table.clear()
            new = list({w for each in split for w in each}.difference(table))
            for at in range(0, len(new), 10_000):
                part = new[at : at + 10_000]
                for word, got in zip(part, tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                    table[word] = np.array(got.ids, "<u4").tobytes()
            ids = pa.array([b"".join(map(table.__getitem__, each)) for each in split], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return texts(docs, key, text).mapInArrow(encode, f"doc_id {key_type(docs, key)}, ids binary")


def decode_ids(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """Adds ``decoded``, the text of the packed ``ids``; bytes that are no UTF-8
    become replacement characters."""
    vocabulary = _vocabulary(vocabulary_file)

    def decode(batches):
        table = pieces(vocabulary)
        for batch in batches:
            decoded = [b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")
                       for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.string())],
                                             ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decode, f"doc_id {key_type(encoded)}, ids binary, decoded string")


def document_tokens(spark: SparkSession, data_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token counts and digests of ids and of the decoded text for every document.

    ``vocabulary_file`` defaults to the byte-level vocabulary in ``TOKENIZER_DIR``.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    decoded = decode_ids(encode_texts(read(spark, data_dir, "documents"), path), path)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
