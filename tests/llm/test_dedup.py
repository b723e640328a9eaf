"""De-duplication against plain versions on small made-up texts."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from dialtone.llm import near_dedup
from dialtone.llm.exact_dedup import exact_duplicates
from dialtone.llm.line_dedup import remove_repeated_lines
from dialtone.llm.near_dedup import chunk_keys, near_duplicates, np, remove_near_duplicates, search_distance


def test_exact_copies_and_colliding_hashes(spark):
    texts = ["one", "two", "one", "six", "", None, "one"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    for largest in (False, True):
        # All texts of one length share this hash.
        for hashed_by in (F.length, None):
            found = exact_duplicates(docs, largest, **({"hashed_by": hashed_by} if hashed_by else {})).collect()
            expected = {}
            for ids in groups.values():
                keep = max(ids) if largest else min(ids)
                expected |= {i: (keep, len(ids), i == keep) for i in ids}
            assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected


def test_lines_on_many_sites_go_but_for_the_first(spark):
    rows = [(i, f"own text of page {i}\nshared notice\nrare {i % 3}", f"site{i % 12}") for i in range(24)]
    rows += [(100 + i, "shared notice", f"site{i}") for i in range(3)]
    # On nine sites only, however often.
    rows += [(200 + i, f"some words of {i}\nnearly everywhere", f"site{i % 9}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    text = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert text[0].split("\n") == ["own text of page 0", "shared notice", "rare 0"]
    assert text[1].split("\n") == ["own text of page 1", "rare 1"]
    assert text[100] == "shared notice"
    assert text[200].endswith("nearly everywhere")


def test_notices_go_from_a_few_sites_but_everyday_sentences_stay(spark):
    own = "a sentence that only page {} has, longer than what it shares"
    rows = [(i, f"{own.format(i)}\nReleased under some free licence.\nAnd then?", f"site{i}") for i in range(4)]
    rows += [(10 + i, f"{own.format(10 + i)}\nThis stands on three sites only.", f"site{i % 3}") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    text = {r.doc_id: r.text.split("\n")[1:] for r in remove_repeated_lines(docs).collect()}
    assert text[0] == ["Released under some free licence.", "And then?"]
    assert text[1] == text[2] == text[3] == ["And then?"]
    assert all(text[10 + i] == ["This stands on three sites only."] for i in range(9))


def test_short_pages_lose_a_long_notice_but_copies_stay_whole(spark):
    notice = "This long notice stands above every page of the catalogue. " * 5
    rows = [(i, f"{notice}\npage {i}", f"site{i}") for i in range(6)]
    # Copies of one page, each with a line of its own.
    page = [f"line {i} of a page that was copied again and again" for i in range(15)]
    rows += [(10 + i, "\n".join([*page[:i], f"changed {i}", *page[i + 1 :]]), f"site{i}") for i in range(6)]
    # Equal pages whose lines all stand elsewhere first.
    rows += [(20 + i, f"{notice}\n{page[9]}", f"site{i}") for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert found == {i: f"page {i}" if 1 <= i < 6 else text for i, text, _ in rows}


def plain_groups(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        n = min(size, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(3, 150))]
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(400)}"
            texts.append(" ".join(copy))
    texts += ["", None, "one", "One", "one two", "one  two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size, percent in ((3, 85), (5, 80)):
        found = {r.doc_id: r.component_id for r in near_duplicates(docs, size, percent).collect()}
        assert [found[i] for i in range(len(texts))] == plain_groups(texts, size, percent)
    kept = {r.doc_id for r in remove_near_duplicates(docs).collect()}
    assert kept == {i for i, x in enumerate(plain_groups(texts, 5, 80)) if i == x}


def test_large_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    # Groups of more than six members count as large here.
    monkeypatch.setattr(near_dedup, "BLOCK", 6)
    rng = random.Random(8)
    page = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(70):
        # Near copies, copies with long changes of their own, and pairs of these.
        own = [f"own{i // 2}x{k}" for k in range(rng.choice((1, 2, 14, 20)))]
        at = rng.randrange(60 - len(own))
        texts.append(" ".join(page[:at] + own + page[at + len(own) :]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size, percent in ((3, 85), (5, 80)):
        found = {r.doc_id: r.component_id for r in near_duplicates(docs, size, percent).collect()}
        expected = plain_groups(texts, size, percent)
        assert [found[i] for i in range(len(texts))] == expected
        assert max(Counter(expected).values()) > 6 and len(set(expected)) > 6


def test_comparisons_grow_in_proportion_to_a_group(spark):
    compared = []

    def saved(df, name):
        path = near_dedup.scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    def all_near(cells):
        """Every member is near every other, but for one that is near nothing."""
        compared.append(cells.count())
        first = cells.where("node > 0").groupBy("group", "cell").agg(near_dedup.F.min("node").alias("a"))
        return cells.where("node > 0").join(first, ["group", "cell"]).where("node > a").selectExpr("a", "node AS b")

    n = 50_000
    links = near_dedup._connect(spark.range(n).selectExpr("7L AS group", "id AS node"), all_near, saved)
    parts = near_dedup.connected_components(links)
    assert (parts.count(), parts.select("component").distinct().count()) == (n - 1, 1)
    assert len(compared) == 3 and sum(compared) < 3.1 * n


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(3)
    distance = search_distance(0.85)
    for _ in range(200):
        a = rng.integers(0, 1 << 16, 64, dtype=np.uint16)
        b = a.copy()
        b[rng.choice(64, distance, replace=False)] += 1
        keys = chunk_keys(np.stack([a, b]), distance)
        assert set(keys[0]) & set(keys[1])
    assert max(Counter(keys[0]).values()) == 1
