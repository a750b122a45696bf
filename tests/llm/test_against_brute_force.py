"""Each operator against a plain version of the same rule, on documents made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendscope.llm import bpe, near_dedup, substring_dedup
from lendscope.llm.bpe import decode_documents, default_tokenizer, encode_documents
from lendscope.llm.decontamination import benchmark_overlap
from lendscope.llm.near_dedup import near_duplicates
from lendscope.llm.neighbours import Buckets, nearest_neighbours
from lendscope.llm.sharding import assign_shards
from lendscope.llm.substring_dedup import repeated_stretches, without_repeated_passages
from lendscope.llm.tables import map_batches
from lendscope.llm.token_records import read_at, read_token_records, write_token_records
from lendscope.llm.warc import capture_history, merge_sorted, write_warc
from tests.llm.texts import benchmark, documents, words


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def spaced(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def near_groups(rows: list[tuple[int, str | None]]) -> dict:
    sets = {}
    for doc_id, text in rows:
        found = spaced(lower(text))
        sets[doc_id] = {tuple(found[k : k + 4]) for k in range(max(1, len(found) - 3))} if found else set()
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            group[a] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_near_duplicates(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, shingle_words=4).collect()}
    assert got == near_groups(documents())


def test_near_duplicates_among_pages_of_one_template(spark):
    """Made-up pages: most of their words are the template's, yet only edited copies of a page belong together."""
    rng = random.Random(8)
    template, rows = words(rng, 140), []
    for page in range(60):
        own = words(rng, 40)
        for copy in range(1 + page % 3):
            text = template + own
            for k in rng.sample(range(len(text)), 3 * copy):
                text[k] = f"edit{rng.random()}"
            rows.append((10 * page + copy, " ".join(text)))
    expected = near_groups(rows)
    assert 60 <= len({component for _, component, _ in expected.values()}) < len(rows)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table, shingle_words=4).collect()} == expected
    assert near_duplicates(table.limit(0)).isEmpty()


def test_edited_copies_too_far_apart_do_not_ask_each_other(spark, monkeypatch):
    """Made-up copies of one text, each with edits of its own: any two share most words, yet too few for a link."""
    rng, asked = random.Random(9), []
    base, rows = words(rng, 200), []
    for copy in range(80):
        text = list(base)
        for k in range(copy % 20, 200, 25):
            text[k] = f"edit{rng.random()}"
        rows.append((copy, " ".join(text)))
    compare = near_dedup._links_to_component
    monkeypatch.setattr(near_dedup, "_links_to_component", lambda outside, *rest: asked.append(outside.count()) or compare(outside, *rest))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == near_groups(rows)
    assert sum(asked) <= len(rows)


def test_repeated_passages(docs):
    seen, expected = set(), {}
    for doc_id, text in documents():
        found = spaced(text)
        cut = set()
        for k in range(len(found) - 19):
            window = tuple(found[k : k + 20])
            cut |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[doc_id] = (len(found), len(cut), " ".join(w for k, w in enumerate(found) if k not in cut))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in without_repeated_passages(docs).collect()}
    assert got == expected
    untouched = {r.doc_id: r.text for r in without_repeated_passages(docs, keep_spacing=True).where("n_removed = 0").collect()}
    assert all(untouched[i] == (t or "") for i, t in documents() if i in untouched)
    assert without_repeated_passages(docs.limit(0)).isEmpty()


def test_packing_is_a_stage_of_its_own_however_few_texts_repeat(docs):
    """Python workers that feed each other within one task take twice the memory."""
    facts = docs.sparkSession.range(3).withColumnRenamed("id", "doc_id")
    used = substring_dedup._packed_with(docs.select("doc_id", "text"), facts)
    plan = used._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan and plan.index("Exchange") < plan.index("MapInArrow")


def test_equal_hashes_of_different_words_cut_nothing():
    """Blocks proposed as earlier text: one really equal from the fourth word on, one that only its hash made equal."""
    text = [b"w%d" % k for k in range(60)]
    real = {"source": 1, "shift": 0, "block": 0, "theirs": b" ".join([b"x", b"y", b"z", *text[3:32]])}
    assert list(repeated_stretches(text, [real], 20)) == [(3, 32)]
    more = {"source": 1, "shift": 0, "block": 1, "theirs": b" ".join([*text[32:40], b"other"])}
    assert list(repeated_stretches(text, [more, real], 20)) == [(3, 40)]
    assert list(repeated_stretches(text, [{**real, "theirs": b" ".join(b"v%d" % k for k in range(32))}], 20)) == []
    assert list(repeated_stretches(text, [{**real, "shift": 7}], 20)) == []


def test_benchmark_overlap(spark, docs):
    def pieces(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    items = [(str(i), pieces(t)) for i, t in benchmark() if i is not None and pieces(t)]
    expected = {}
    for doc_id, text in documents():
        found, hit, names = pieces(text), set(), set()
        for name, item in items:
            n = min(13, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)}
            for k in range(len(found) - n + 1):
                if tuple(found[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    names.add(name)
        expected[doc_id] = (len(found), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(found))
    table = spark.createDataFrame(benchmark(), "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in benchmark_overlap(docs, table).collect()}
    assert got == expected
    assert benchmark_overlap(docs, table.limit(0)).where("n_hit > 0 or contaminated").isEmpty()


def test_tokens_equal_the_library_and_decode_to_the_text(docs):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    got = {r.doc_id: (r.ids, r.text) for r in
           decode_documents(encode_documents(docs, default_tokenizer()), default_tokenizer()).collect()}
    for doc_id, text in documents():
        assert got[doc_id] == (tokenizer.encode(text or "", add_special_tokens=False).ids, text or "")


def test_other_jobs_do_not_hold_the_encoder_in_memory(spark):
    table = SimpleNamespace(sparkSession=spark, mapInArrow=lambda run, schema: run)
    encoders = lambda batches: iter([bpe.worker_encoder.cache_info().currsize])
    bpe.worker_encoder(default_tokenizer())
    assert list(map_batches(table, encoders, "n long", bpe.worker_encoder)([])) == [1]
    assert list(map_batches(table, encoders, "n long")([])) == [0]


def test_texts_reach_python_in_small_batches(spark):
    sizes = lambda batches: (pa.RecordBatch.from_pydict({"n": [len(batch)]}) for batch in batches)
    assert max(r.n for r in map_batches(spark.range(0, 5000, 1, 1), sizes, "n long").collect()) <= 1000


def test_often_used_words_stay_in_memory_and_others_make_room():
    memory = bpe.Memory(8)
    for k in range(50):
        new = memory.missing({"often", f"once {k}"})
        assert set(new) == ({"often", "once 0"} if k == 0 else {f"once {k}"})
        memory.update((word, b"ids") for word in new)
        assert memory["often"] == b"ids" and len(memory) + len(memory.older) <= 12


def test_token_records_keep_order_and_allow_single_reads(spark, docs, scratch):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    files = write_token_records(docs, scratch, default_tokenizer()).orderBy("first_doc").collect()
    got, start = {r.doc_id: (r.start, r.ids) for r in read_token_records(spark, scratch).collect()}, 0
    for doc_id, text in documents():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert got[doc_id] == (start, ids)
        start += len(ids)
    last = read_at(scratch, files[-1].file, files[-1].width, files[-1].n_docs - 1)
    assert last == (documents()[-1][0], ids)


def test_token_records_are_read_and_summed_up_in_one_pass(spark, docs, scratch):
    write_token_records(docs, scratch, default_tokenizer())
    records = read_token_records(spark, scratch, checksums=True)
    assert records._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    for row in records.collect():
        assert (row.n_tokens, row.ids_crc32) == (len(row.ids), zlib.crc32(np.array(row.ids, "<u4").tobytes()))


def test_no_rows_give_no_tokens_records_or_captures(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, ids string, start string")
    assert encode_documents(docs, default_tokenizer(), decode=True).isEmpty()
    write_token_records(docs, f"{scratch}/records", default_tokenizer())
    assert read_token_records(spark, f"{scratch}/records").isEmpty()
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/warc")
    assert capture_history(spark, f"{scratch}/warc").isEmpty()


def test_neighbours_reach_the_recall_and_skip_unusable_vectors(spark):
    points = np.random.default_rng(3).normal(size=(1_500, 24)).round(3)
    points[40:60] = points[0]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    rows += [(9_000, None), (9_050, [0.0] * 24), (9_100, [float("nan")] * 24), (9_150, [None] * 24), (9_200, [1.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0").collect()
    norms, hits = np.linalg.norm(points, axis=1), 0
    for query in range(0, 1_500, 50):
        cosine = points @ points[query] / norms / norms[query]
        cosine[query] = -2
        best = np.lexsort([np.arange(1_500), -cosine.round(12)])[:5].tolist()
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])]
        assert len(got) == 5 and query not in got
        hits += len(set(got) & set(best))
    assert len(found) == 150 and hits >= 0.9 * 150


def test_neighbours_of_every_vector_length_and_of_remote_queries(spark):
    random = np.random.default_rng(5)
    crowd = [(k, (np.r_[np.ones(8), np.zeros(8)] + random.normal(size=16) / 50).tolist()) for k in range(1, 700)]
    rows = [*crowd, (1_000, [0.0] * 15 + [-1.0]), *((2_000 + k, [1.0, float(k)]) for k in range(4)), (3_000, [5.0, 0.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id >= 1000").collect()
    got = {q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in (1_000, 2_000, 3_000)}
    cosines = sorted((v[15] / np.linalg.norm(v), k) for k, v in crowd)  # of the remote query, signs turned
    assert got[1_000] == [k for _, k in cosines[:5]]
    assert got[2_000] == [3_000, 2_001, 2_002, 2_003] and got[3_000] == [2_000, 2_001, 2_002, 2_003]


def test_share_of_buckets_looked_into_falls_as_the_table_grows():
    shares = []
    for rows in (2_000, 50_000, 5_000_000):
        layout = Buckets.for_table(rows, 64)
        buckets = np.prod([2 * w for w in layout.widths])
        assert rows / 8 <= buckets <= rows
        shares.append(layout.probes / buckets)
    assert shares[0] > 3 * shares[1] > 9 * shares[2]


def test_no_vectors_have_no_neighbours(spark):
    nothing = spark.createDataFrame([], "vec_id long, embedding array<float>, id string, vector string, length int")
    assert nearest_neighbours(nothing, "vec_id % 50 = 0").isEmpty()


def test_shards_fit_and_hold_every_row(spark, docs):
    repeated = docs.select("doc_id", "text").union(spark.range(300).selectExpr("7 AS doc_id", "repeat('z', 400) AS text"))
    shards = assign_shards(repeated, max_bytes=20_000)
    assert shards.count() == repeated.count()
    sizes = shards.groupBy("shard").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("held")).collect()
    assert all(s["bytes"] <= 20_000 or s.held == 1 for s in sizes)
    names = sorted(s.shard for s in sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert assign_shards(repeated.limit(0)).isEmpty()


def test_captures_come_back_in_order_with_revisits(spark, scratch):
    pages = [(4, "https://b.example/x", "same"), (2, "http://www.a.example/?q", "same"), (9, None, None), (5, "", ""),
             (7, "https://a.example/é", "ünique"), (1, "not a url [", "other")]
    files = write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch).collect()
    got = capture_history(spark, scratch).collect()
    assert [(r.url_key, r.captured_at) for r in got] == sorted((r.url_key, r.captured_at) for r in got)
    first = {"same": 2, "": 5, "ünique": 7, "other": 1}
    for row in got:
        html = next(h or "" for i, _, h in pages if i == row.page_id)
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        refers_to = None if first[html] == row.page_id else first[html]
        assert (row.payload_bytes, row.payload_digest, row.refers_to) == (len(html.encode()), digest, refers_to)
    with open(os.path.join(scratch, files[0].file), "rb") as data:
        data.seek(next(r.offset for r in got if r.file == files[0].file))
        assert gzip.GzipFile(fileobj=data).read(8) == b"WARC/1.1"


def test_captures_of_one_url_are_merged_by_several_tasks(spark, scratch):
    pages = spark.range(0, 6_000, 1, 3).selectExpr("id AS page_id", "'https://a.example/' AS url", "string(id) AS html")
    write_warc(pages, scratch)
    got = capture_history(spark, scratch).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert [r.page_id for r in got] == list(range(6_000))
    assert max(Counter(r.task for r in got).values()) <= 3_000


def test_loser_tree_merges_any_number_of_runs():
    rng = np.random.default_rng(1)
    for count in range(7):
        runs = [sorted(rng.integers(0, 9, size=rng.integers(0, 6)).tolist()) for _ in range(count)]
        rows = [iter([{"url_key": str(k), "captured_at": "", "page_id": 0} for k in run]) for run in runs]
        assert [int(r["url_key"]) for r in merge_sorted(rows)] == sorted(k for run in runs for k in run)
