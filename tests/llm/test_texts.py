"""Operations on document texts against their plain restatements."""

import os
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from logsift.llm import curve_packing, license_rules, line_runs, near_duplicates, phrase_index, queries
from logsift.llm.words import WHITE_SPACE, split_words
from tests.llm import brute

#: Made up for the tests: an ordinary sentence, repeated below with small changes.
BASE = " ".join(f"word{i}" for i in range(60))
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "One"), (6, "one two three"), (7, BASE), (8, BASE.upper()),
       (9, BASE.replace("word30", "changed")), (10, BASE.replace(" ", "\n")), (11, "É é ß   x퟿ 日本語 "),
       (12, (BASE + "\n") * 400), (13, "<|endoftext|> 's  ab   c\r\n\r\n d")]


def pairs(df, key, *columns):
    rows = df.select(key, *columns).collect()
    out = {r[0]: tuple(r)[1:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_repeated_lines_on_tables(spark, tables, rows_of):
    want = brute.repeated_lines(rows_of(tables, "documents", "doc_id", "text"))
    got = pairs(queries.documents_without_repeated_lines(spark, tables), "doc_id", "n_lines", "n_dropped", "kept_sha256")
    assert got == {d: (n, k, brute.sha(t)) for d, (n, k, t) in want.items()}


def test_repeated_lines_of_odd_texts(documents):
    line = "Read our TERMS of service.  "
    rows = [*ODD, (20, f"{line}\nkept a"), (21, f"\t{line.lower()}"), (22, f"{line}\n{line}\n"), (23, "short\nshort")]
    got = line_runs.drop_repeated_lines(documents(rows), batches=3, fan_in=2)
    assert {"lang", "items", "part"} <= set(got.columns)
    want = brute.repeated_lines(rows)
    assert want[20][1] == 1 and want[21][1:] == (1, "") and want[22][1] == 0
    assert pairs(got.fillna({"text": ""}), "doc_id", "n_lines", "n_dropped", "text") == want
    assert line_runs.drop_repeated_lines(documents([])).count() == 0


def test_each_line_key_lies_in_one_run(spark):
    # Made-up keys: "a" is held by all documents, "b" by the two smallest, each other one by one document.
    held = [(d, k.encode()) for d in range(12) for k in ("a", f"own {d}", *("b" * (d < 2)))]
    table = spark.createDataFrame([*held, (None, b"a"), (None, b"b")], "doc_id long, line_key binary")
    index, sizes = line_runs.LineRuns(fan_in=2), []
    for batch in line_runs._in_falling_order(table, 5):
        sizes.append(batch.count())
        index.add(batch)
        keys = [bytes(r.line_key) for level in index.levels for run in level for r in run.collect()]
        assert len(keys) == len(set(keys))
    assert len(sizes) == 5 and sum(sizes) == table.count() and len(index.levels) == 3
    assert {(bytes(r.line_key), r.last_doc) for r in index.repeated(3).collect()} == {(b"a", 11), (b"b", 1)}


def test_near_duplicates_on_tables(spark, tables, rows_of):
    want = brute.near_groups(rows_of(tables, "documents", "doc_id", "text"), 4)
    got = pairs(queries.near_duplicate_documents(spark, tables), "doc_id", "n_shingles", "component_id", "kept")
    assert got == {d: (n, c, c == d) for d, (n, c) in want.items()}
    assert len({c for _, c in want.values()}) < len(want)


def test_near_duplicates_of_odd_texts_in_small_parts(documents):
    drift = [(100 + k, " ".join(f"w{i}" for i in range(3 * k, 3 * k + 80))) for k in range(12)]
    rows = [*ODD, *drift, (200, BASE + " more"), (201, BASE + " more")]
    want = brute.near_groups(rows, 5)
    assert want[111][1] == 100 and want[1][1] == 1 and want[10][1] == 7
    for part in (150, 1_000_000):
        got = near_duplicates.near_duplicates(documents(rows), part_shingles=part)
        assert pairs(got, "doc_id", "n_shingles", "component_id") == want
    assert near_duplicates.near_duplicates(documents([])).count() == 0
    assert near_duplicates.near_duplicates(documents([(1, None)])).collect()[0].component_id == 1


def test_sketches_fill_every_bin_and_estimate_similarity():
    rng = np.random.default_rng(3)
    for shared, alone in ((1, 0), (900, 100), (300, 300)):
        values = rng.integers(0, 2**63, shared + 2 * alone).astype(np.uint64)
        sets = np.r_[values[:shared + alone], values[:shared], values[shared + alone:]]
        rows = near_duplicates.sketch(sets, np.array([0, shared + alone, len(sets)]), 400)
        assert (rows < np.uint64(2**64 - 1)).all()
        assert abs((rows[0] == rows[1]).mean() - shared / len(values)) < 0.12


def test_benchmark_text_on_tables(spark, tables, rows_of):
    want = brute.benchmark_hits(rows_of(tables, "documents", "doc_id", "text"), rows_of(tables, "benchmark", "item_id", "text"))
    got = pairs(queries.benchmark_text_in_documents(spark, tables), "doc_id", "n_words", "n_hit", "n_items", "items_sha256",
                "contaminated")
    assert got == {d: (n, h, len(i), brute.sha(",".join(i)), h > 0 and 20 * h >= n) for d, (n, h, i) in want.items()}
    assert any(h for _, h, _ in want.values())


def test_benchmark_text_in_odd_texts(spark, documents):
    items = [(1, "word3, WORD4; word5"), (10, "É"), (2, BASE), (2, BASE), (3, None), (4, "..."), (5, "one two three"), (6, "absent words")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for pass_chars in (40, 10**6):
        got = phrase_index.find_phrases(documents(ODD), bench, pass_chars=pass_chars)
        assert {"lang", "part"} <= set(got.columns)
        rows = got.select("doc_id", "n_words", "n_hit", "items", "text", "spans").collect()
        assert {r[0]: tuple(r)[1:4] for r in rows} == brute.benchmark_hits(ODD, items)
        for r in rows:
            inside = " ".join((r.text or "").encode()[s.start:s.stop].decode() for s in r.spans)
            assert len(phrase_index.split_words(phrase_index.pa.array([inside]), phrase_index.NOT_ALPHANUMERIC).hashes) == r.n_hit
    empty = phrase_index.find_phrases(documents(ODD), bench.limit(0))
    assert {r.n_hit for r in empty.collect()} == {0}
    assert phrase_index.find_phrases(documents([]), bench).count() == 0


def packed_right(pieces, texts):
    """Every id lies in one piece, sequences have no gaps, and lengths are full or powers of two."""
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert by_doc.keys() == texts.keys()
    for doc, own in by_doc.items():
        ids = [*encoder.encode(texts[doc] or "", add_special_tokens=False).ids, 1]
        own.sort(key=lambda p: p.start)
        assert [p.start for p in own] == [sum(q.length for q in own[:i]) for i in range(len(own))]
        assert sum(p.length for p in own) == own[0].doc_tokens == len(ids)
        for p in own:
            raw = np.array(ids[p.start:p.start + p.length], "<u4").tobytes()
            assert p.ids_crc32 == zlib.crc32(raw)
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        size = 0
        for p in own:
            assert p.offset == size
            size += p.length
        assert size <= 2048 and size & size - 1 == 0


def test_packing_on_tables(spark, tables, rows_of):
    packed_right(queries.packed_documents(spark, tables).collect(), dict(rows_of(tables, "documents", "doc_id", "text")))


def test_packing_of_odd_texts(documents):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    packed_right(curve_packing.with_checksum(curve_packing.pack_along_curve(documents(ODD), ranks)).collect(), dict(ODD))
    assert curve_packing.pack_along_curve(documents([]), ranks).count() == 0


def test_strings_of_special_tokens_are_their_ids():
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert curve_packing.token_ids("a <|endoftext|> b", ranks).tolist() == [64, 220, 50256, 275]


def test_packing_of_a_very_long_run_of_white_space(documents):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [(1, "a" + " " * 1_100_000 + "b"), (2, "a b")]
    packed_right(curve_packing.with_checksum(curve_packing.pack_along_curve(documents(rows), ranks)).collect(), dict(rows))


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_every_point_by_single_steps(dimensions, bits):
    points = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    keys = curve_packing.hilbert_key(points, bits)
    assert sorted(keys) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_licenses(spark, tables, documents):
    s = license_rules.SENTENCES
    mit = f"Copyright 2020 A. Person.\n\n{s['mit-grant'].replace(', ', ',' + chr(10))}:\n\n{s['mit-notice']}.\n"
    rows = [(1, mit), (2, "Prose without end\nLicensed under CC BY-NC 4.0.\nMore prose."), (3, None), (4, ""),
            (5, "We talked about the MIT License."), (6, f"{s['bsd-grant']}: {s['bsd-endorse']}. {s['mit-notice']}."),
            (7, f"{s['gpl2-terms']}."), (8, "Released under the MIT License.\nReleased under the MIT License.")]
    got = {r.doc_id: r.licenses for r in license_rules.scan_licenses(documents(rows)).collect()}
    assert got == {1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: [], 4: [], 5: [], 6: ["BSD-3-Clause"], 7: ["GPL-2.0-or-later"], 8: ["MIT"]}
    notices = {"This work is licensed under the GNU General Public License, version 3.": "GPL-3.0", "Released under the MIT License.": "MIT",
               "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "Licensed under the Apache License, Version 2.0.": "Apache-2.0"}
    texts = dict(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect())
    for r in queries.document_licenses(spark, tables).collect():
        lines = (texts.pop(r.doc_id) or "").split("\n")
        assert set(r.licenses) == {notices[x.strip()] for x in lines if x.strip() in notices}
    assert not texts


def licenses_of(documents, texts):
    rows = license_rules.scan_licenses(documents(list(enumerate(texts)))).collect()
    return {texts[r.doc_id]: r.licenses for r in rows}


def test_licenses_that_differ_in_few_words(documents):
    s = license_rules.SENTENCES
    header = ("This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as "
              "published by\nthe Free Software Foundation; either version {} of the License, or\n(at your option) any later version.")
    bsd = s["bsd-grant"] + ":\n\n3. {} used to endorse or promote products derived from this software without specific prior written permission."
    want = {header.format(2): ["GPL-2.0-or-later"], header.format(3): ["GPL-3.0-or-later"], header.format(9): [],
            header.format(3).replace(";", ","): ["GPL-3.0-or-later"], s["mpl-terms"] + ". More.": ["MPL-2.0"],
            bsd.format("Neither the name of the University nor the names of its contributors may be"): ["BSD-3-Clause"],
            bsd.format("Neither the name of Example Inc. nor the names of its contributors may be"): ["BSD-3-Clause"],
            bsd.format("The name of the author may not be"): ["BSD-3-Clause"], s["bsd-grant"] + ":": ["BSD-2-Clause"],
            f"{s['bsd-grant']}:\n{s['bsd-advert']}: This product includes software.\n{s['bsd-endorse']}.": ["BSD-4-Clause"]}
    assert licenses_of(documents, list(want)) == want


def test_licenses_in_notices_about_any_program(documents):
    header = ("Example is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {} General Public License as "
              "published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.")
    want = {"Foo is released under the MIT License.": ["MIT"], "Some prose. Foo and Bar are\navailable under the terms of the MIT license.": ["MIT"],
            "This file is licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
            "A is licensed under the MIT License\nB is licensed\nunder the ISC License": ["MIT", "ISC"],
            "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
            "# SPDX-License-Identifier: LGPL-2.1-or-later\nimport os": ["LGPL-2.1-or-later"],
            "Foo is distributed under the GNU GPL v3 or later.": ["GPL-3.0-or-later"],
            header.format("Lesser", "2.1"): ["LGPL-2.1-or-later"], header.format("Lesser", 3): ["LGPL-3.0-or-later"],
            header.format("Affero", 3): ["AGPL-3.0-or-later"], "Foo is not released under the MIT License.": [],
            "Ask whether Foo is released under the MIT License.": [], "Foo was rewritten under the MIT License.": []}
    assert licenses_of(documents, list(want)) == want


@pytest.mark.parametrize("text", ["word: " + " " * 10_000_000 + "version 2", "lorem ipsum dolor " * 500_000, "foo is released under " * 300_000, ": " * 1_000_000])
def test_long_texts_without_sentences(text):
    known = license_rules.known_sentences()
    begun = time.process_time()
    assert license_rules.sentence_ids(f"{text}\n\nReleased under the MIT License.", known) == ["notice-MIT"]
    assert time.process_time() - begun < 30


def test_words_made_to_collide_differ():
    """Words that agree under every polynomial hash modulo a power of two."""
    word = "a"
    for _ in range(10):
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    hashes = split_words(pa.array([word, f"x {other}", word.upper()]), WHITE_SPACE).hashes
    assert hashes[0] != hashes[2] and hashes[0] == hashes[3]


def test_documents_that_share_furniture_form_no_large_group(spark, monkeypatch):
    """Made up: every document shares a third of its words with all others, and none is a duplicate."""
    draw = np.random.default_rng(11)
    common = " ".join(f"menu{k}" for k in range(60))
    docs = [(i, " ".join(f"w{k}" for k in draw.integers(0, 10**6, 62)) + " " + common) for i in range(3000)]
    docs += [(10_000 + i, text.replace("menu7 ", "")) for i, text in docs[:20]]
    groups = {}
    real = near_duplicates.connected_components

    def watched(links):
        found = real(links)
        groups[len(groups)] = found.groupBy("component").count().agg({"count": "max"}).first()[0]
        return found

    monkeypatch.setattr(near_duplicates, "connected_components", watched)
    rows = near_duplicates.near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(8)).collect()
    assert {(r.doc_id, r.component_id) for r in rows if r.doc_id != r.component_id} == {(10_000 + i, i) for i in range(20)}
    assert groups[0] <= 3
