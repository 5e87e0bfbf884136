"""Operations on labels, pages, vectors, conversations and shards."""

import base64
import gzip
import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest

from logsift.llm import chat_format, components, dual_tree, quality_trees, queries, slot_shards, warc_members

#: Made up for the tests: texts that look like markers of the template, escaped or not.
MARKED = ["</s>[INST] ok [/INST]", r"[\INST] a [\\/INST]", "<s", " ", "", "\n", " [/INST", "[/ROLE]x[TEXT]", r"<\s>", "a [", None]


def test_quality_scores_hold_on_documents_kept_from_fitting(spark, tables, rows_of):
    labels = dict(rows_of(tables, "labels", "doc_id", "quality"))
    rows = queries.document_quality(spark, tables).collect()
    assert len(rows) == spark.read.parquet(f"{tables}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    held = [r for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean([r.predicted == labels[r.doc_id] for r in held]) > 0.95


def test_quality_of_odd_input(spark, documents):
    docs = documents([(1, None), (2, ""), (3, "a b c"), (4, "x" * 300_000), (5, "!!!")])
    for marks in ([], [(1, 1, 0), (3, None, 0), (99, 0, 1)], [(2, 0, 0), (3, 1, 0), (4, 1, 0), (5, 0, 0)]):
        model = quality_trees.fit_quality(docs, spark.createDataFrame(marks, "doc_id long, quality int, toxic int"))
        got = quality_trees.score_quality(docs, model).collect()
        assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert quality_trees.score_quality(documents([]), model).count() == 0


def test_trees_learn_a_rule_of_two_statistics():
    rows = np.random.default_rng(1).random((4000, 5)).astype(np.float32)
    wanted = ((rows[:, 1] > 0.5) ^ (rows[:, 3] > 0.3)).astype(float)
    model = quality_trees.fit_trees(rows[:3000], wanted[:3000])
    assert ((model.predict(rows[3000:]) > 0.5) == wanted[3000:]).mean() > 0.97


def pages_right(rows, pages):
    def first(html):
        return min(p for p, h in pages if (h or "") == (html or ""))
    want = {}
    for page, html in pages:
        data = (html or "").encode()
        again = first(html) != page
        want[page] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if again else "response",
                      first(html) if again else None)
    assert len(rows) == len(want)
    assert {r.page_id: tuple(r)[1:] for r in rows} == want


def test_archives_on_tables(spark, tables, rows_of):
    pages_right(queries.archived_pages(spark, tables).collect(), rows_of(tables, "pages", "page_id", "html"))


def test_archives_of_odd_pages(spark, tmp_path):
    pages = [(1, None), (2, ""), (3, "\r\n\r\nWARC/1.1\r\n\r\n"), (4, "é" * 70_000), (5, "x"), (6, "x"), (7, "a\nb\r\n")]
    table = spark.createDataFrame([(p, None if p == 5 else "http://a/ b\n", h, "y") for p, h in pages],
                                  "page_id long, url string, html string, digest string")
    pages_right(warc_members.archive_pages(table).collect(), pages)
    assert {r.record_type for r in warc_members.archive_pages(table, revisit_bytes=2).collect()} == {"response"}
    assert warc_members.archive_pages(table.limit(0)).count() == 0
    warc_members.write_archives(table.coalesce(1), f"{tmp_path}/one")
    assert warc_members.normalise_archives(spark, f"{tmp_path}/one", f"{tmp_path}/many") == 7
    archive = next(p for p in (tmp_path / "many").iterdir() if p.name.endswith(".warc.gz"))
    for line in (tmp_path / "many" / f"{archive.name}.index").read_text().splitlines():
        _, offset, length, record = line.split("\t")
        member = archive.read_bytes()[int(offset):int(offset) + int(length)]
        assert f"WARC-Record-ID: {record}".encode() in gzip.decompress(member)


def test_archives_of_pages_without_or_with_repeated_ids(spark):
    pages = [(None, None, "x"), (None, None, "y"), (2, None, "x"), (2, None, "x"), (3, "u", "x")]
    rows = warc_members.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    found = sorted(((r.page_id or 0, r.record_type, r.refers_to) for r in rows))
    assert found == [(0, "response", None)] * 2 + [(2, "response", None)] * 2 + [(3, "revisit", 2)]


def best_matches(vectors, k=5):
    ids = np.array([v for v, _ in vectors])
    table = np.floor(256 * np.array([x for _, x in vectors], np.float64)).astype(np.int64)
    out = {}
    for i in np.flatnonzero(ids % 50 == 0):
        scores = table @ table[i]
        order = [j for j in np.lexsort([ids, -scores]) if j != i][:k]
        out |= {(int(ids[i]), r + 1): (int(ids[j]), int(scores[j])) for r, j in enumerate(order)}
    return out


def test_top_k_on_tables(spark, tables, rows_of):
    sound = [(v, x) for v, x in rows_of(tables, "embeddings", "vec_id", "embedding")
             if x is not None and all(c is not None and np.isfinite(c) for c in x)]
    got = queries.nearest_vectors(spark, tables).collect()
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got} == best_matches(sound)


def test_top_k_of_odd_vectors_in_small_shards(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] * (1 + i % 3) + rng.normal(size=8) * 0.05).tolist()) for i in range(900)]
    rows += [(1000 + i, rows[0][1]) for i in range(300)]
    odd = [(5000, None), (5050, [None] + [0.0] * 7), (5100, [float("nan")] * 8), (5150, [float("inf")] * 8), (5200, [1.0, 2.0])]
    table = spark.createDataFrame([(v, x, 1) for v, x in rows + odd], "vec_id long, embedding array<float>, shard int")
    want = best_matches([(v, np.float32(x)) for v, x in rows])
    monkeypatch.setattr(dual_tree.cover_tree, "__defaults__", (None, 16))
    for shard_rows in (200, 10_000):
        got = dual_tree.top_k(table, "vec_id % 50 = 0", shard_rows=shard_rows, block_rows=shard_rows // 20).collect()
        assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in got} == want
    assert dual_tree.top_k(table.limit(0), "vec_id % 50 = 0").count() == 0
    large = spark.createDataFrame([(None, [9.0]), (50, [1.0]), (2**60 + 1, [2.0]), (50, [3.0])], "vec_id long, embedding array<float>")
    assert {r.vec_id for r in dual_tree.top_k(large, "vec_id % 50 = 0").collect()} == {2**60 + 1}
    assert dual_tree.top_k(table.filter("vec_id < 3"), "vec_id % 50 = 0").count() == 2


def test_far_shards_are_not_searched(spark, monkeypatch):
    """Each vector lies in one shard, and queries go only to shards that may hold a match: here those of their own cluster."""
    draw = np.random.default_rng(12)
    rows = [(i, (np.eye(8)[i % 8] * 20 + draw.normal(size=8) * 0.1).tolist()) for i in range(4000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    moved = []
    real = dual_tree.streamed

    def watched(residents, visitors, *rest):
        moved.append((residents.count(), visitors.count()))
        return real(residents, visitors, *rest)

    monkeypatch.setattr(dual_tree, "streamed", watched)
    got = dual_tree.top_k(table, "vec_id % 10 = 0", shard_rows=250).collect()
    assert {(r.query_id, r.rank) for r in got} == {(q, k) for q in range(0, 4000, 10) for k in range(1, 6)}
    assert all(r.vec_id % 8 == r.query_id % 8 for r in got)
    assert moved[0] == (4000, 400) and moved[1][0] == 4000 and moved[1][1] <= 400 * 3


def test_conversations_on_tables(spark, tables, rows_of):
    want = defaultdict(list)
    for conv, turn, role, text in rows_of(tables, "conversations", "conv_id", "turn", "role", "text"):
        want[conv].append((turn is None, turn or 0, role or "", text or ""))
    got = chat_format.digests(chat_format.format_conversations(spark.read.parquet(f"{tables}/conversations.parquet"))).collect()
    assert len(got) == len(want)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in got:
        turns = [t[2:] for t in sorted(want[r.conv_id])]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(turns), len(loss))
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert r.loss_sha256 == sha(loss)


def test_marked_conversations_are_read_back(spark):
    roles = ["user", "assistant", "system", "", None, "[TEXT]", r"to\ol</s>"]
    rows = [(i, k, role, text, "x") for i, text in enumerate(MARKED) for k, role in enumerate([*roles, *roles[::-1]])]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    formatted = chat_format.format_conversations(turns)
    for r in formatted.select("conv_id", "formatted", "loss_spans", chat_format.parsed(formatted.formatted).alias("turns")).collect():
        text = MARKED[r.conv_id] or ""
        assert [tuple(t) for t in r.turns] == [(role or "", text) for role in [*roles, *roles[::-1]]]
        assert len(r.loss_spans) == 2
        assert len({r.formatted[s.start:s.start + s.length] for s in r.loss_spans}) == 1
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_no_marker_is_left_inside_a_text(spark):
    # made up: markers that a tokeniser would act on, though the parser would not stumble over them
    turns = spark.createDataFrame([(1, 0, "user", "a </s> b [ROLE] <s>"), (1, 1, "assistant", "[/INST] c [INST] <s")],
                                  "conv_id long, turn long, role string, text string")
    assert chat_format.format_conversations(turns).first().formatted == (
        r"<s>[INST] a <\/s> b [\ROLE] <\s> [/INST] [\/INST] c [\INST] <s</s>")


def test_a_conversation_of_many_turns(spark):
    turns = spark.range(20_000).selectExpr("1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '<s>') AS text")
    row = chat_format.digests(chat_format.format_conversations(turns)).first()
    loss = "".join(f"{k}<s>" for k in range(1, 20_000, 2))
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (20_000, len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_shards_on_tables(spark, tables, rows_of):
    texts = dict(rows_of(tables, "documents", "doc_id", "text"))
    places, sizes = defaultdict(list), defaultdict(int)
    for r in queries.document_shards(spark, tables).collect():
        data = (texts.pop(r.doc_id) or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        places[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert not texts and sorted(places) == list(range(16))
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_maps_are_edited_with_few_moves(spark, documents, tmp_path):
    sizes = np.random.default_rng(2).integers(1, 1000, 4096).tolist()
    owner = slot_shards.fresh_map(sizes, 16)
    for shards in (17, 15):
        edited = slot_shards.edited_map(sizes, owner, shards)
        loads = np.bincount(edited, sizes, shards)
        assert len(loads) == shards and loads.max() < 1.02 * loads.min()
        assert np.mean(np.array(edited) != owner) < 0.12
    docs = documents([(i, "x" * i) for i in range(50)] + [(1, None), (7, "")])
    for version, shards in ((1, 4), (2, 5), (3, 5)):
        rows = slot_shards.assign_shards(docs, shards, map_folder=f"{tmp_path}/map").collect()
        assert len(rows) == 52 and {r.shard for r in rows} == set(range(shards))
        assert spark.read.parquet(f"{tmp_path}/map").selectExpr("max(version)").first()[0] == version
    assert slot_shards.assign_shards(documents([])).count() == 0


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i, i + 1) for i in range(40)], [(0, i) for i in range(1, 30)] + [(50, 51), (51, 49)]])
def test_components(spark, links):
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {n: n for pair in links for n in pair if pair[0] != pair[1]}
    for _ in want:
        for a, b in links:
            if a != b:
                want[a] = want[b] = min(want[a], want[b])
    assert got == want
