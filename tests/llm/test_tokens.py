import bisect
import os

import numpy as np
import pytest
from corpus import SCHEMA, documents
from corpus_pipeline import pack_sequences
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dailywx.llm.packing import best_fit_runs, pack, sequences, token_pieces
from dailywx.llm.token_files import STRIDE, Code, code_lengths, read_token_files, write_token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR isn't set")
ODD = [(400, "tabs\tand spaces  here", "en", "x"), (401, "ΟΔΟΣ İ 'tis 12½ a_b é <|endoftext|> x <|ENDOFTEXT|>", "en", "x"),
       (402, "<|ENDOFTEXT|> in capitals, 12<|x", "en", "x"), (403, "so" + " " * 2_000_000 + "long\n", "en", "x")]


def _ids(name, rows, end):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    return {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [end] for r in rows}


def test_runs_pack_like_piece_by_piece():
    made = np.random.default_rng(1)
    for _ in range(50):
        capacity = int(made.integers(1, 60))
        lengths = made.integers(1, capacity + 1, int(made.integers(0, 300)))
        gaps, opened = [], 0
        for n in sorted(lengths, reverse=True):
            at = bisect.bisect_left(gaps, n)
            gap = gaps.pop(at) if at < len(gaps) else capacity
            opened += at >= len(gaps) and gap == capacity
            if gap > n:
                bisect.insort(gaps, gap - n)
        runs = best_fit_runs(np.bincount(lengths, minlength=capacity + 1), capacity)
        used = set()
        for i in range(len(lengths)):
            first, sequence, each, *_ = runs[np.searchsorted(runs[:, 0], i, "right") - 1]
            used.add(sequence + (i - first) // each)
        assert len(used) == -(-(sum(lengths) + sum(gaps)) // capacity)


@needs_tokenizers
def test_pipeline_ends_with_token_ids(spark):
    rows = documents()[:20]
    placed = pack_sequences(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in placed} == _ids("byte_bpe_50k.json", rows, 0)


@needs_tokenizers
def test_packed_sequences_hold_every_id_once(spark):
    rows = documents() + ODD
    docs = spark.createDataFrame(rows, SCHEMA)
    placed = pack(token_pieces(docs, os.path.join(FOLDER, "byte_bpe_50k.json"), with_ids=True)).cache()
    whole = {r.sequence_id: np.frombuffer(r.ids, "<u4") for r in sequences(placed).collect()}
    assert max(map(len, whole.values())) <= 2048
    found = {}
    for r in sorted(placed.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += whole[r.sequence_id][r.offset:r.offset + r.length].tolist()
    assert found == _ids("byte_bpe_50k.json", rows, 0)
    assert pack(token_pieces(docs.where(F.lit(False)), os.path.join(FOLDER, "byte_bpe_50k.json"))).count() == 0


def test_codes_are_complete_and_reversible():
    made = np.random.default_rng(2)
    for most in (9, 12, 18):
        counts = np.floor(made.pareto(0.5, 300) * 3).astype(int) % 100_000
        lengths = code_lengths(counts, most)
        assert lengths.max() <= most and (2.0 ** -lengths[lengths > 0].astype(float)).sum() == 1
        code, ids = Code(lengths), made.choice(np.flatnonzero(counts), 1000)
        data, starts = code.encode(ids)
        sizes = np.minimum(STRIDE, 1000 - STRIDE * np.arange(len(starts)))
        assert (code.decode(data, starts, sizes) == ids).all()


@needs_tokenizers
def test_token_files_round_trip(spark, tmp_path):
    rows = documents() + ODD
    docs = spark.createDataFrame(rows, SCHEMA)
    write_token_files(docs, os.path.join(FOLDER, "word_bpe_49k.json"), str(tmp_path / "files"))
    wanted, at = _ids("word_bpe_49k.json", rows, 2), 0
    found = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in found] == sorted(wanted)
    for r in found:
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (at, wanted[r.doc_id])
        at += r.n_tokens
    write_token_files(docs.where(F.lit(False)), os.path.join(FOLDER, "word_bpe_49k.json"), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
