"""The corpus operators against brute force, on small rows built here."""

from __future__ import annotations

import gzip
import hashlib
import random
import re
import string

import numpy as np
import pytest
import tiktoken
from pyspark.errors import PythonException

from wagelens.llm import bpe, chat, language_model, near_duplicates, neighbours, quality, sharding, warc
from wagelens.llm.contamination import contaminated_words, without_passages
from wagelens.llm.cuckoo import CuckooFilter
from wagelens.llm import lines as line_index
from wagelens.llm.lines import LineIndex
from wagelens.llm.templates import TemplateError, compile_template
from wagelens.session import fresh_location

SCHEMA = "doc_id long, text string, shard string, row string"  # columns whose names the operators use themselves


def _prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("alpha beta gamma delta über solar wind Node tree lake").lower() + str(draw.randrange(99)) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Invented texts with near copies, repeated rows, nulls, empty and very long ones."""
    base = _prose(1, 120).split()
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in (3, 60, 118)]
    texts = [" ".join(base), *near, _prose(2, 80), "", None, "  \n\t", "two words", "two  WORDS", _prose(3, 40_000)]
    rows = [(i, text, "x", None) for i, text in enumerate(texts)] + [(None, " ".join(base), None, None), (4, _prose(2, 80), "x", None)]
    return spark.createDataFrame(rows, SCHEMA)


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(documents):
    rows = [row for row in documents.collect() if row.doc_id is not None]
    component = {row.doc_id: row.doc_id for row in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                one, two = _shingles(a.text), _shingles(b.text)
                if one and 100 * len(one & two) >= 85 * len(one | two):
                    component[a.doc_id] = min(component[a.doc_id], component[b.doc_id])
    got = near_duplicates.near_duplicate_groups(documents, 0.85).collect()
    assert len(got) == documents.count()
    for row in got:
        assert row.component_id == component.get(row.doc_id)
        assert row.kept == (row.doc_id is None or component[row.doc_id] == row.doc_id)


def test_blocks_of_a_large_cloud_lose_no_link():
    base = [f"w{i}" for i in range(100)]
    draw = random.Random(5)
    sets = []
    for _ in range(60):
        words = list(base)
        for _ in range(draw.randrange(4)):
            words[draw.randrange(100)] = f"x{draw.random()}"
        sets.append(near_duplicates.shingle_set(" ".join(words).encode()))
    group = list(range(len(sets)))
    for i, j in near_duplicates.joining_links(sets, np.ones(len(sets), dtype=bool), 0.85):
        group = [group[i] if g == group[j] else g for g in group]
    for i, one in enumerate(sets):
        for j, two in enumerate(sets):
            shared = len(np.intersect1d(one, two))
            if 100 * shared >= 85 * (len(one) + len(two) - shared):
                assert group[i] == group[j]


def test_tokens_equal_the_library_and_decode_again(documents):
    path = bpe.rank_path()
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    mine = bpe.Tokenizer(path)
    draw = random.Random(7)
    for _ in range(3000):
        text = "".join(draw.choice("abcdetinosr  gh'éß漢\n🙂=-\t1") for _ in range(draw.randrange(40)))
        ids = mine.encode(text).tolist()
        assert ids == library.encode_ordinary(text)
        assert "".join(mine.decode(ids, block=2)) == text
    tokens = bpe.encode_texts(documents)
    assert sorted(row.text for row in bpe.decode_tokens(tokens).collect()) == sorted(row.text or "" for row in documents.collect())


def test_language_model_probabilities_and_held_out_gain(spark, documents):
    got = language_model.text_scores(documents).collect()
    assert len(got) == documents.count() and all(row.score < 0 and row.n_tokens >= 1 for row in got)
    assert language_model.text_scores(documents.limit(0)).count() == 0
    # Two invented languages: words of one text always come from the same one.
    draw = random.Random(3)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{draw.randrange(50)}" for _ in range(60))) for i in range(400)]
    held = [row for row in language_model.text_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect() if row.held_out]
    assert sum(row.score for row in held) > sum(row.base_score for row in held) + 10 * len(held)


def test_every_repeated_word_gets_a_class_by_its_contexts(spark):
    # Two invented languages of 2000 words each, whose words all end alike.
    draw = random.Random(4)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{draw.randrange(2000)}xyz" for _ in range(100))) for i in range(800)]
    held = [row for row in language_model.text_scores(spark.createDataFrame(rows, "doc_id long, text string")).collect() if row.held_out]
    # Knowing the language of every word is worth log10(2) = 0.30 a word.
    assert sum(row.score - row.base_score for row in held) > 0.2 * sum(row.n_tokens for row in held)


def test_quality_on_held_out_documents(spark, documents):
    good = [(i, _prose(i, 60 + i % 90), 1) for i in range(400)]
    bad = [(1000 + i, " ".join([f"spam{i}"] * 40 + ["!!!! $$$$"] * 20), 0) for i in range(200)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    scored = quality.quality_scores(rows, rows).join(rows, "doc_id").where("held_out").collect()
    assert sum(row.predicted == row.quality for row in scored) >= 0.98 * len(scored)
    unlabelled = quality.quality_scores(documents, rows.limit(0)).collect()
    assert len(unlabelled) == documents.count() and all(row.predicted == 1 for row in unlabelled)


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = {i: row.tolist() for i, row in enumerate(draw.normal(size=(300, 16)))} | {300: [0.0] * 16, 301: None, 302: [float("nan")] * 16}
    vectors[7] = vectors[8] = vectors[9]  # ties
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(table.where("vec_id % 20 = 0"), table, k=5).collect()
    for query in range(0, 300, 20):
        scores = sorted((-float(np.dot(vectors[query], vectors[i])), i) for i in range(300) if i != query)[:5]
        assert [row.vec_id for row in sorted(got, key=lambda r: r["rank"]) if row.query_id == query] == [i for _, i in scores]
    assert {row.query_id for row in got} == set(range(0, 300, 20))


def test_conversations_read_back(spark):
    # Made-up turns that hold control strings, backslashes and nulls.
    said = ["<|im_end|>", "a\\b [INST] \\\\", None, "", "</s>\\<s>", "<|im_start|>user"]
    rows = [(c, t, ("user", "assistant", None)[(c + t) % 3], text) for c in range(3) for t, text in enumerate(said)]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for got in chat.conversation_digests(formatted).collect():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == got.conv_id]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert got.n_turns == len(turns) and got.loss_chars == len(loss)
        assert got.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert got.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_templates_are_sandboxed():
    render = compile_template("{% for m in all %}{% if m.n > 1 %}{{ m.t + '!' }}{% else %}-{% endif %}{% endfor %}{{ 'a' + 'b' }}")
    assert "".join(text for text, _ in render({"all": [{"n": 1, "t": "x"}, {"n": 2, "t": "y"}]}, False)) == "-y!ab"
    for source in ("{{ open('x') }}", "{{ m['x'] }}", "{{ (lambda: 1)() }}", "{% include x %}", "{% if 1 %}"):
        with pytest.raises(TemplateError):
            compile_template(source)


def test_contamination_counts_words_inside_windows(spark, documents):
    item = _prose(9, 14)
    texts = [f"before {item.upper().replace(chr(220), chr(252))} after", " ".join(item.split()[3:13]), " ".join(item.split()[:9]), "Short, item!", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(2, item), (10, item), (3, "short item"), (4, ""), (None, item)], "item_id long, text string")
    got = {row.doc_id: (row.n_hit, row["items"]) for row in contaminated_words(docs, benchmark).collect()}
    assert got == {0: (14, ["10", "2"]), 1: (10, ["10", "2"]), 2: (0, []), 3: (2, ["3"]), 4: (0, [])}
    assert contaminated_words(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_contamination_and_cuts_equal_brute_force(spark):
    draw = random.Random(11)
    words = lambda n: [draw.choice(["Ab", "c1", "über", "d"]) for _ in range(n)]
    said = lambda n: "".join(word + draw.choice([" ", ", ", "\n-"]) for word in words(n))
    items = {i: said(n) for i, n in enumerate([14, 12, 10, 7, 25])}
    docs = {i: draw.choice(["", "- "]) + said(draw.randrange(40)) + draw.choice([*items.values(), ""]) + said(draw.randrange(30)) for i in range(60)}
    cut = lambda text: re.findall(r"[^\W_]+", text)
    lower = lambda text: [word.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)) for word in cut(text)]
    table = lambda rows, key: spark.createDataFrame(list(rows.items()), f"{key} long, text string")
    got = {row.doc_id: row for row in contaminated_words(table(docs, "doc_id"), table(items, "item_id")).collect()}
    left = {row.doc_id: row.text for row in without_passages(table(docs, "doc_id"), table(items, "item_id")).collect()}
    for doc, text in docs.items():
        mine, hit, found = lower(text), set(), set()
        for item, other in items.items():
            other = lower(other)
            size = min(10, len(other))
            windows = {tuple(other[i : i + size]) for i in range(len(other) - size + 1)}
            for i in range(len(mine) - size + 1):
                if tuple(mine[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item))
        assert (got[doc].n_words, got[doc].n_hit, got[doc]["items"]) == (len(mine), len(hit), sorted(found))
        assert [i for first, last in got[doc].spans for i in range(first, last + 1)] == sorted(hit)
        assert cut(left[doc]) == [word for i, word in enumerate(cut(text)) if i not in hit]
        assert hit or left[doc] == text


def test_copies_without_id_fill_all_shards(spark):
    rows = spark.range(6000).selectExpr("if(id % 2 = 0, null, id) as doc_id", "if(id % 2 = 0, 'one text', concat('text ', id)) as text")
    sizes = sharding.assign_shards(rows, shards=24).groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert len(sizes) == 24 and sizes.max() - sizes.min() < 0.05 * sizes.mean()


def test_shards_are_whole_and_even(documents, spark):
    rows = spark.createDataFrame([(i, "same" if i % 3 == 0 else f"text {i} " * (i % 7)) for i in range(3000)], "doc_id long, text string")
    got = sharding.assign_shards(rows, shards=5).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3000 and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard").slot)
    assert sharding.assign_shards(documents).count() == documents.count()
    assert sharding.assign_shards(documents.limit(0)).count() == 0


def test_archives_read_back(spark):
    pages = [(1, "http://a.example/", "<p>ü</p>"), (2, None, "<p>ü</p>"), (3, "http://b.example/x y", None), (None, "u", "alone"), (5, "u", "z" * 300_000)]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), fresh_location(spark, "archives"))
    got = {row.page_id: row for row in warc.read_archives(files).collect()}
    assert (got[1].record_type, got[1].refers_to, got[1].payload_bytes, got[1].payload) == ("revisit", 2, 9, None)
    assert got[2].payload == "<p>ü</p>".encode() and got[2].verified and got[3].payload == b"" and got[5].payload_bytes == 300_000
    with pytest.raises(warc.ArchiveError):
        warc.parse(b"WARC/1.1\r\nContent-Length: 5\r\n\r\nabc\r\n\r\n")


def test_a_payload_without_its_digest_is_an_error(spark, folder, tmp_path, monkeypatch):
    # A record damaged for this test: its payload is changed after the digest was taken.
    sound = gzip.decompress(warc.record(1, "http://a.example/", b"made-up page", None))
    (tmp_path / "damaged.warc.gz").write_bytes(gzip.compress(sound.replace(b"made-up page", b"made-up cage")))
    files = spark.createDataFrame([(f"file://{tmp_path}/damaged.warc.gz", 1)], "path string, records long")
    assert [row.verified for row in warc.read_archives(files).collect()] == [False]
    monkeypatch.setattr(warc, "write_archives", lambda pages, to: files)
    with pytest.raises(PythonException, match="does not have the digest"):
        warc.archived_pages(spark, folder).collect()


def test_line_index_is_reversible(spark, documents):
    first = spark.createDataFrame([(1, "a shared long line\nown line number one"), (2, "A shared long line \nshort\nshort")], "doc_id long, text string")
    second = spark.createDataFrame([(0, "a shared long line"), (3, "own line number one"), (None, "a shared long line")], "doc_id long, text string")
    both = first.union(second)
    texts = lambda index, docs: {row.doc_id: row.text for row in index.deduplicate(docs).collect()}
    one = LineIndex.empty(spark).add(first)
    two = one.add(second)
    assert texts(one, first) == {1: "a shared long line\nown line number one", 2: "short\nshort"}
    assert texts(two, both) == {0: "a shared long line", 1: "own line number one", 2: "short\nshort", 3: "", None: "a shared long line"}
    assert texts(two.delete(second.select("doc_id")), first) == texts(one, first)
    assert LineIndex.empty(spark).add(documents).deduplicate(documents).count() == documents.count()


@pytest.mark.parametrize("group", [line_index.GROUP_ROWS, 5])
def test_lines_equal_brute_force(spark, monkeypatch, group):
    # With groups of 5 rows, shards grow in number with each addition and the frequent line overfills its shard.
    monkeypatch.setattr(line_index, "GROUP_ROWS", group)
    monkeypatch.setattr(line_index, "SHARDS", 2)
    draw = random.Random(12)
    pool = [f"{pad}Common line {i}{pad}" for i in range(60) for pad in ("", " ", "\t")] + ["short", "", "COMMON LINE 1"]
    texts = {i: "\n".join(["in every document", *draw.choices(pool, k=draw.randrange(12))]) for i in range(80)}
    table = lambda ids: spark.createDataFrame([(i, texts[i]) for i in ids], "doc_id long, text string")
    index = LineIndex(*(getattr(LineIndex.empty(spark), name) for name in ("references", "filters")), 2).add(table(range(40, 80))).add(table(range(40)))
    index = index.delete(spark.range(10).withColumnRenamed("id", "doc_id"))
    key = lambda line: line.strip(" \t").lower()
    holders: dict[str, int] = {}
    for i in range(79, 9, -1):
        holders |= {key(line): i for line in texts[i].split("\n")}
    for row in index.deduplicate(table(range(10, 80))).collect():
        lines = texts[row.doc_id].split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or holders[key(line)] == row.doc_id]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_cuckoo_filter_forgets_only_what_is_removed():
    keys = np.random.default_rng(2).integers(-(2**62), 2**62, 5000)
    held = CuckooFilter()
    held.add(keys[:500])
    held.add(keys[500:4000])
    held.remove(keys[:1000])
    held = CuckooFilter.from_bytes(held.to_bytes())
    assert held.found(keys[1000:4000]).all() and held.found(keys[4000:]).mean() < 0.02 and held.found(keys[:1000]).mean() < 0.02
