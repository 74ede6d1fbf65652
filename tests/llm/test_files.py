"""Token files, byte-level BPE and WARC archives: exact round trips, odd rows included."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import zlib

import numpy as np
import pytest
import tiktoken

from tallyspark.llm import byte_bpe, token_files, warc
from tallyspark.session import new_work_dir

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
ODD_TEXTS = ["", " ", "\n", " a", "a ", "a\n\nb", "a  b", "a \n b.", "a\tb, c", "don't 's", "<|endoftext|> x", "日本 é\x00", "word " * 3000, None]


def docs(spark, texts):
    rows = [(i, t, "x", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(3)


def test_token_files_hold_every_document_in_order(spark):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    texts = [*ODD_TEXTS, *ODD_TEXTS]
    manifest = token_files.write_token_files(docs(spark, texts), new_work_dir(spark, "tokens"), path)
    got = sorted(token_files.read_token_files(spark, manifest, token_files.ids_crc32, "ids_crc32").collect())
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == want


def test_token_files_of_an_empty_table_and_null_ids(spark):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    empty = token_files.write_token_files(docs(spark, ["a"]).limit(0), new_work_dir(spark, "tokens"), path)
    assert token_files.read_token_files(spark, empty, token_files.ids_crc32, "c").count() == 0
    rows = spark.createDataFrame([(None, "a"), (5, "b"), (5, "b")], "doc_id long, text string")
    manifest = token_files.write_token_files(rows, new_work_dir(spark, "tokens"), path)
    got = token_files.read_token_files(spark, manifest, token_files.ids_crc32, "c").orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in got] == [(None, 0, 2), (5, 2, 2), (5, 4, 2)]


def test_byte_bpe_matches_tiktoken_and_decodes(spark):
    path = f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r for r in byte_bpe.round_trip(docs(spark, ODD_TEXTS), path).collect()}
    plain = {r.doc_id: r.ids for r in byte_bpe.encode_documents(docs(spark, ODD_TEXTS), path).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = other.encode_ordinary(text or "")
        assert plain[i] == ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_archives_return_every_page(spark):
    html = ["<p>a</p>", "b" * 300_000, "", None, "<p>a</p>", "é\r\n\r\nWARC/1.1\r\n", "<p>a</p>"]
    rows = [(i, None if i == 1 else f"http://x/{i}\r\nA: b", h, "z") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    paths = warc.write_archives(pages, new_work_dir(spark, "warc"))
    got = {r.page_id: tuple(r)[1:] for r in warc.read_archives(spark, paths).collect()}
    first: dict[bytes, int] = {}
    for i, text in enumerate(html):
        data = (text or "").encode()
        origin = first.setdefault(data, i)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        kind = ("response", None) if origin == i else ("revisit", origin)
        assert got[i] == (len(data), digest, *kind)
    assert warc.write_archives(pages.limit(0), new_work_dir(spark, "warc")) == []
    assert warc.read_archives(spark, []).count() == 0


def test_small_payloads_are_never_revisits(spark):
    pages = spark.createDataFrame([(1, "u", "aa"), (2, "u", "aa"), (3, "u", "bbbb"), (4, "u", "bbbb")], "page_id long, url string, html string")
    paths = warc.write_archives(pages, new_work_dir(spark, "warc"), least_bytes=3)
    got = {r.page_id: r.refers_to for r in warc.read_archives(spark, paths).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 3}


def test_damaged_archives_are_reported():
    good = warc.record_bytes(1, "u", b"some payload") + warc.record_bytes(2, "u", b"")
    assert [r.headers["warc-record-id"] for r in warc.read_records(io.BytesIO(good))] == ["<urn:page:1>", "<urn:page:2>"]
    with pytest.raises(warc.WarcError, match="ends within"):
        list(warc.read_records(io.BytesIO(good[:-9])))
    altered = zlib.decompress(warc.record_bytes(1, "u", b"some payload"), 31).replace(b"some", b"same")
    packer = zlib.compressobj(wbits=31)
    with pytest.raises(warc.WarcError, match="digest"):
        list(warc.read_records(io.BytesIO(packer.compress(altered) + packer.flush())))
