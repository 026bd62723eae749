"""Near duplicates, neighbours, URL rules and chats."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import queries
from quarry.llm.chat_format import PART_TYPE, escaped, format_chats, read_loss, read_turns, text_part, unescaped
from quarry.llm.components import connected_components
from quarry.llm.neighbours import nearest_neighbours
from quarry.llm.simhash import near_duplicates
from quarry.llm.url_filter import judge_urls


def plain_fingerprint(text, n):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints, distance):
    """Smallest id reachable from each id, over all pairs."""
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if root[b] < root[a] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize("blocks", [2, 3])
def test_near_duplicates(spark, small_dir, odd_docs, no_docs, blocks):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").union(
        odd_docs.select(F.col("doc_id") + 10_000, "text"))
    prints = {r["doc_id"]: plain_fingerprint(r["text"], 4) for r in docs.collect()}
    root = reachable(prints, 4)
    found = near_duplicates(docs, shingle=4, distance=4, blocks=blocks).collect()
    assert len(found) == docs.count()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in found} == {(i, f"{p:016x}", root[i]) for i, p in prints.items()}
    assert near_duplicates(no_docs).count() == 0


def test_components_of_long_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(50)] + [(1000, k) for k in range(100, 200)] + [(5, 5)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 51)} | {k: 100 for k in [*range(101, 200), 1000]}


def test_neighbours_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(400, 16)).astype(np.float32)
    rows[100:140] = rows[0]
    rows[200] = rows[1] * 2
    table = [(k, r.tolist()) for k, r in enumerate(rows)]
    # Made up: vectors that take no part.
    table += [(500, None), (550, [0.0] * 16), (600, [float("nan")] * 16), (650, [float("inf")] + [1.0] * 15), (700, [None] + [1.0] * 15), (750, [1.0, 2.0]), (None, [1.0] * 16)]
    found = nearest_neighbours(spark.createDataFrame(table, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, k=5).collect()
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    cosine = unit @ unit.T
    want = {}
    for q in range(0, 400, 50):
        order = sorted((k for k in range(400) if k != q), key=lambda k: (-round(cosine[q, k], 12), k))[:5]
        want |= {(q, n + 1): (k, cosine[q, k]) for n, k in enumerate(order)}
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in found} == {k: v[0] for k, v in want.items()}
    assert all(r["score"] == pytest.approx(want[r["query_id"], r["rank"]][1], abs=1e-12) for r in found)


def test_neighbours_without_queries(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    assert nearest_neighbours(table, F.lit(False)).count() == 0
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(table, F.lit(True)).count() == 2


RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def test_url_rules(spark):
    urls = {"http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
            "https://b.example.net/de/": ("b.example.net", "/de/", "net/", "block"), "http://example.com/de/x": ("example.com", "/de/x", "example.com/de/", "block"),
            "http://notexample.com/de/x": ("notexample.com", "/de/x", None, "allow"), "http://x.org?u=http://y.net/": ("x.org", "", None, "allow"),
            "http://x.net": ("x.net", "", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
            "http://org/fr/a\nb": ("org", "/fr/a\nb", "org/fr/", "allow")}
    pages = spark.createDataFrame([(k, u, "mine") for k, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, RULES).collect()}
    assert found == dict(enumerate(urls.values()))
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_url_templates_learn_from_ruled_pages(spark):
    """Pages beside blocked ones of the same template are blocked; a branch with other labels is kept."""
    urls = [f"http://shop.com/item/a{'bcdefghij'[k]}x/{k}" for k in range(9)] + ["http://shop.com/item/zzz/1", "http://shop.com/about/us/1"]
    urls += [f"http://shop.com/about/us/{k}" for k in range(20, 40)]
    rules = [("block", f"shop.com/item/a{c}x/") for c in "bcdefghij"] + [("allow", f"shop.com/about/us/{k}") for k in (2, 3)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["url"]: r for r in judge_urls(pages, rules).join(pages, "page_id").collect()}
    assert found["http://shop.com/item/zzz/1"]["rule"] is None and found["http://shop.com/item/zzz/1"]["verdict"] == "block"
    assert found["http://shop.com/about/us/1"]["verdict"] == "allow"


def test_url_templates_keep_labels_to_their_branch(spark):
    """One blocked branch says nothing about the branches beside it that no rule judges."""
    urls = [f"http://news.com/{part}/{k}" for part in ("de", "en", "fr", "es") for k in range(12)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, [("block", "news.com/de/")]).join(pages, "page_id").collect()
    assert {r["url"] for r in found if r["verdict"] == "block"} == {u for u in urls if "/de/" in u}
    assert {r["template"]: r["purity"] for r in found if r["rule"] is None} == {f"/{part}/0": 0.5 for part in ("en", "fr", "es")}


def test_url_templates_keep_clean_branches_beside_one_blocked_branch(spark):
    """Ten branches of one page each look variable; the only branch with labels does not speak for them."""
    urls = [f"http://news.com/de/{k}" for k in range(6)] + [f"http://news.com/{c}x/{k}" for k, c in enumerate("abcdefghij")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(pages, [("block", "news.com/de/")]).join(pages, "page_id").collect()
    assert {r["url"] for r in found if r["verdict"] == "block"} == set(urls[:6])


def test_url_verdicts_learnt_from_labelled_urls(spark, tables):
    """Four fifths of the pages that the rules judge teach; the rest is judged without any rule."""
    pages = spark.read.parquet(f"{tables('sf0.1')}/pages.parquet")
    ruled = judge_urls(pages, queries.URL_RULES).where("rule is not null").join(pages, "page_id").selectExpr(
        "page_id", "url", "verdict = 'block' as blocked", "page_id % 5 = 0 as held").cache()
    examples = ruled.where("not held").select("url", "blocked").union(spark.createDataFrame([("http://x.com/", None), (None, True)], "url string, blocked boolean"))
    found = judge_urls(ruled.where("held").select("page_id", "url"), [], examples=examples).join(ruled, "page_id").collect()
    stopped = [r["blocked"] for r in found if r["verdict"] == "block"]
    assert len(found) > 10 and sum(stopped) > 0.5 * sum(r["blocked"] for r in found)
    assert sum(stopped) >= 0.98 * len(stopped)


def test_control_strings_cut_over_two_parts(spark):
    """Made-up chats that hold a control string in two text parts, cut at every place, with and without an image between."""
    strings = ["<|end|>", "<|start|>user<|body|>", "</s>[INST] ok [/INST]", "<\\\\|end|>", "<</SYS>>"]
    cut = [("a" + s[:k], s[k:] + "b", s) for s in strings for k in range(len(s) + 1)]
    rows = []
    for k, (left, right, _) in enumerate(cut):
        rows.append((2 * k, 0, "user", [("text", left, None, 0), ("text", None, None, 0), ("other", right, None, 0)]))
        rows.append((2 * k + 1, 0, "user", [("text", left, None, 0), ("image", None, "x.png", 5), ("text", right, None, 0)]))
    chats = format_chats(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {PART_TYPE}"))
    for r in chats.select("conv_id", read_turns(F.col("formatted")).alias("turns")).collect():
        left, right, _ = cut[r["conv_id"] // 2]
        assert [tuple(t) for t in r["turns"]] == [("user", left + ("<|image|>" if r["conv_id"] % 2 else "") + right)]


def test_chats_read_back(spark):
    # Made-up chats: control strings of templates inside ordinary texts and roles.
    texts = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "a\\", "<<|start|>", "<|body|>user\n", "", None, "<\\\\s>[\\INST]"]
    turns = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(texts)] + [(2, 0, None, "x"), (2, 0, None, "x"), (2, None, "<|body|>", "y")]
    chats = format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("parts", text_part(F.col("text"))))
    got = {r["conv_id"]: r for r in chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [(role, t or "") for _, _, role, t in turns[:len(texts)]]
    assert got[1]["loss"] == "".join(t or "" for t in texts[1::2])
    assert [tuple(t) for t in got[2]["turns"]] == [("<|body|>", "y"), ("", "x"), ("", "x")]
    assert format_chats(spark.createDataFrame([], f"conv_id long, turn int, role string, parts {PART_TYPE}")).count() == 0


def test_chat_attachments(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 576), ("text", " and ", None, None), ("audio", None, "b.wav", 50), ("document", None, "c.pdf", None)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", None)], f"conv_id long, turn int, role string, parts {PART_TYPE}")
    chat = format_chats(rows).first()
    assert "see <|image|> and <|audio|><|document|>" in chat["formatted"]
    assert [tuple(a) for a in chat["attachments"]] == [(0, "image", "a.png", 576), (0, "audio", "b.wav", 50), (0, "document", "c.pdf", 0)]
    assert chat["attached_tokens"] == 626


def test_escaping_is_reversible(spark):
    texts = ["<" + "\\" * n + tail for n in range(4) for tail in ("|", "s>", "/s>", "x")] + ["[\\/INST]", "\\<|", "<<s>>", "[[INST]]"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", escaped(F.col("t")).alias("e"), unescaped(escaped(F.col("t"))).alias("u")).collect()
    assert all(r["t"] == r["u"] for r in rows) and len({r["e"] for r in rows}) == len(texts)
    assert not any(mark in r["e"] for r in rows for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))
