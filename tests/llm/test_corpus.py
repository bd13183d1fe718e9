"""Corpus operators against brute force, round trips and planted cases.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from frayscope.llm import attention, byte_bpe, chat_format, decontamination, jaccard, language_model, line_dedup, page_text, quality, secret_scan, sharding
from frayscope.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, shard string"
ODD = [(900, None, None, "x"), (901, "", "en", None), (902, " \n\t ", "en", None), (903, "one", "en", "y"), (904, "é\\s<|🙂", "fr", "z")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(["an", "the", "or", "li", "be", "su", "ka"], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(3, 120)) for _ in range(60)]
    near = [t.replace(" the ", " ", 1) for t in texts[:10]]
    passage = "a line that many of these documents share"
    texts += [*texts[:5], *near, *(f"{t}\n{passage}\n{t[:40]}" for t in texts[20:30]), prose(rng, 20_000)]
    return [(k, t, "en", "s") for k, t in enumerate(texts)] + ODD


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_merge_replay_equals_the_public_encoder(ranks):
    import tiktoken

    encoder = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaabbc eEtthein  \n'sé🙂0123", k=rng.randint(0, 80))) for _ in range(2000)] + ["a" * 3000, "<|endoftext|>", ""]
    bpe = byte_bpe.ByteBpe(ranks)
    ids = bpe.encode(texts)
    assert ids == [encoder.encode_ordinary(t) for t in texts]
    assert [bpe.decode(i).decode() for i in ids] == texts


def test_short_pieces_are_merged_together_whatever_their_number(ranks, monkeypatch):
    rng = random.Random(2)
    pieces = list({bytes(rng.choices(b" aeinrstth", k=rng.randint(1, byte_bpe.SHORT))) for _ in range(3000)})
    expected = byte_bpe.replay_merges(pieces, byte_bpe.PairRanks(ranks))
    table, calls, look_up = byte_bpe.PairTable(ranks), [], byte_bpe.PairTable.look_up
    monkeypatch.setattr(byte_bpe.PairTable, "look_up", lambda *args: calls.append(1) or look_up(*args))
    packed = byte_bpe.merge_rows(pieces, table)
    assert [np.frombuffer(ids, byte_bpe.ID).tolist() for ids in packed] == expected
    assert len(calls) <= 3 * byte_bpe.SHORT
    assert byte_bpe.merge_rows([], table) == []


def test_token_ids_decode_to_the_documents(docs, rows, empty, ranks):
    encoded = byte_bpe.encode_documents(docs, ranks)
    assert encoded.columns == ["doc_id", "lang", "shard", "token_ids"]
    decoded = {r["doc_id"]: bytes(r["decoded"]).decode() for r in byte_bpe.decode_documents(encoded, ranks).collect()}
    assert decoded == {r[0]: r[1] or "" for r in rows}
    assert byte_bpe.token_digests(empty, ranks).count() == 0


def test_minimal_hash_places_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 20_000))
    assert sorted(line_dedup.look_up(line_dedup.build_hash(keys), keys)) == list(range(len(keys)))


def test_shared_lines_stay_in_the_smallest_document_only(docs, rows, empty):
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").lower()

    holders: dict[str, set[int]] = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    expected = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        expected[doc_id] = "\n".join(x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc_id)
    assert {r["doc_id"]: r["text"] or "" for r in line_dedup.drop_shared_lines(docs).collect()} == expected
    assert line_dedup.drop_shared_lines(empty).count() == 0


def brute_groups(rows: list[tuple], percent: int) -> dict[int, int]:
    sets = {}
    for doc_id, text, *_ in rows:
        w = words(text)
        sets[doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return group


def test_similar_groups_equal_brute_force(docs, rows, empty):
    found = {r["doc_id"]: r["component_id"] for r in jaccard.similar_groups(docs).collect()}
    assert found == brute_groups(rows, 75)
    assert jaccard.similar_groups(empty).count() == 0


def test_similar_groups_compared_in_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 4)
    rng = random.Random(3)
    rows = []
    for family in range(3):
        base = [f"w{family}-{k}" for k in range(60)]
        for _ in range(25):
            text = list(base)
            for k in rng.sample(range(60), rng.randint(0, 3)):
                text[k] = f"x{rng.random()}"
            rows.append((len(rows), " ".join(text)))
    found = {r["doc_id"]: r["component_id"] for r in jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == brute_groups(rows, 75)


def test_only_shingle_sets_that_are_read_twice_are_stored(docs, monkeypatch):
    stored, cut = [], jaccard.cut_lineage
    monkeypatch.setattr(jaccard, "cut_lineage", lambda df: stored.append(df.columns) or cut(df))
    jaccard.similar_groups(docs)
    assert stored.count(["node", "shingles"]) == 1


def test_similar_texts_are_found_beside_a_related_one(spark):
    """Two similar texts whose first common neighbour is a third that only shares a passage."""
    rows = []
    for family in range(150):
        base = [f"w{family}-{k}" for k in range(80)]
        edited = base[:74] + [f"e{family}-{k}" for k in range(6)]
        related = base[:30] + [f"r{family}-{k}" for k in range(50)]
        rows += [(3 * family + k, " ".join(text)) for k, text in enumerate((base, edited, related))]
    found = {r["doc_id"]: r["component_id"] for r in jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {d: d - 1 if d % 3 == 1 else d for d, _ in rows}


def test_tree_search_loses_no_similar_point():
    rng = np.random.default_rng(2)
    base = rng.poisson(6, (40, 64))
    points = np.concatenate([base + rng.poisson(0.3, base.shape) for _ in range(5)])
    found = {(q, r) for q, near in jaccard.similar_points(points, np.arange(len(points)), 75) for r in near.tolist()}
    sizes = points.sum(1)
    shared = np.minimum(points[:, None], points[None]).sum(-1)
    i, j = np.nonzero(np.triu(175 * shared >= 75 * (sizes[:, None] + sizes[None]), 1))
    assert found == set(zip(i.tolist(), j.tolist(), strict=True))


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 120)] + [(7, 5), (5, 7), (5, 5)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 10 for k in range(10, 41)}, **{k: 100 for k in range(100, 120)}, 5: 5, 7: 5}


def test_passages_are_found_with_replaced_and_lost_words(spark, docs, empty):
    rng = random.Random(9)
    item = prose(rng, 40)
    changed = item.split()
    changed[12], changed[27] = "replaced", "words"
    del changed[20]
    planted = [(500, f"{prose(rng, 50)} {item} {prose(rng, 9)}", "en", ""), (501, f"{prose(rng, 30)}\n{' '.join(changed).upper()}", "en", "")]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    both = docs.unionByName(spark.createDataFrame(planted, SCHEMA))
    found = decontamination.find_benchmark_passages(both, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(500, 1), (501, 1)}
    assert decontamination.drop_contaminated(both, benchmark).count() == docs.count()
    assert decontamination.find_benchmark_passages(empty, benchmark).count() == 0


def test_every_passage_with_enough_words_in_place_has_a_seed():
    # Longer passages hold a part of 9 to 17 words with at least the same share in place.
    for n in range(decontamination.SPAN, 2 * decontamination.SPAN):
        for kept in itertools.combinations(range(n), math.ceil(0.6 * n)):
            places = set(kept)
            assert any(all(at + k in places for k in mask) for mask in decontamination.MASKS for at in kept), (n, kept)


def test_passages_with_many_replaced_words_are_found(spark):
    rng = random.Random(12)
    items = [[f"w{rng.randrange(10**6)}" for _ in range(n)] for n in (15, 20, 27, 40) for _ in range(10)]
    texts = []
    for k, item in enumerate(items):
        changed = set(range(3 - k % 2, len(item), 4 - k % 2)) if k % 10 < 4 else set(rng.sample(range(len(item)), int(0.4 * len(item))))
        texts.append((k, " ".join(["before", *("other" if i in changed else w for i, w in enumerate(item)), "after"]), "en", ""))
    benchmark = spark.createDataFrame([(k, " ".join(item)) for k, item in enumerate(items)], "item_id long, text string")
    found = decontamination.find_benchmark_passages(spark.createDataFrame(texts, SCHEMA), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(k, k) for k in range(len(items))]


def test_quotes_and_split_passages_are_found(spark):
    item, other = [f"a{k}" for k in range(59)], [f"b{k}" for k in range(16)]
    texts = [
        ["x", *item[11:41], "y"],
        [*other[:8], *(f"c{k}" for k in range(20)), *other[8:]],
        [*item[:12], "x"],
        [*other[:8], "x"],
    ]
    docs = spark.createDataFrame([(k, " ".join(t), "en", "") for k, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["n_matched"] for r in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    assert found == {(0, 1): 30, (1, 2): 16}


def test_short_items_are_found_whole(spark):
    items = ["photosynthesis", "who won", "what is the capital of peru", "a b c d e f g h"]
    texts = [f"so {item} then" for item in items] + ["who has won", "what is the capital of chile", "a b c d e f g x", "a b c d e f g"]
    docs = spark.createDataFrame([(k, t, "en", "") for k, t in enumerate(texts)], SCHEMA)
    found = decontamination.find_benchmark_passages(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(k, k) for k in range(4)]


def test_rule_statistics_and_verdicts(spark, docs, rows, empty):
    text = "a b c d e f g h x a b c d e f g h\n# $\n# $\n\n"
    stats = dict(zip(quality.STATISTICS, quality.rule_statistics(text), strict=True))
    assert (stats["n_words"], stats["word_chars"], stats["n_symbols"], stats["n_dup_lines"], stats["n_repeat_words"]) == (21, 21, 4, 1, 16)
    rng = random.Random(4)
    junk = [(1000 + k, " ".join(f"{w}###" for w in prose(rng, 60).split()), "en", "") for k in range(30)]
    good = [(2000 + k, prose(rng, 80), "en", "") for k in range(200)]
    table = spark.createDataFrame(junk + good, SCHEMA)
    labels = spark.createDataFrame([(r[0], int(r[0] >= 2000)) for r in (junk + good)[::2]] + [(None, 1)], "doc_id long, quality int")
    verdicts = {r["doc_id"]: r["kept"] for r in quality.judge_documents(table, quality.fit_quality(table, labels)).collect()}
    held_out = [r[0] for r in (junk + good)[1::2]]
    assert np.mean([verdicts[d] == (d >= 2000) for d in held_out]) > 0.95
    unlabelled = quality.fit_quality(docs, labels.limit(0))
    assert quality.judge_documents(docs, unlabelled).count() == len(rows) and quality.judge_documents(empty, unlabelled).count() == 0


def test_conversations_read_back_from_their_formatted_text(spark):
    turns = [
        (1, 1, "assistant", "<|end|> \\s \\c <<|"), (1, 0, "user", None), (1, 2, "assistant", "second"), (1, 2, "assistant", "second"),
        (2, None, None, "<|next|>"), (2, 0, "assistant", ""), (None, 0, "user", "no id"),
    ]
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    listed = "user\n\nassistant\n<|end|> \\s \\c <<|\nassistant\nsecond\nassistant\nsecond\n"
    assert got[1]["turns_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert got[1]["loss_sha256"] == hashlib.sha256(b"<|end|> \\s \\c <<|secondsecond").hexdigest()
    assert (got[1]["n_turns"], got[2]["n_turns"], got[2]["loss_chars"], len(got)) == (4, 2, 0, 3)


def test_shards_have_near_equal_bytes_and_gapless_slots(docs, rows, empty, spark):
    many = spark.range(4000).selectExpr("id as doc_id", "if(id % 3 = 0, 'copied text', repeat(cast(id as string), int(id % 50))) as text")
    placed = sharding.shard_documents(many, 8).collect()
    sizes, slots = Counter(), {}
    for r in placed:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(placed) == 4000 and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(docs).count() == len(rows) and sharding.shard_documents(empty).count() == 0


def test_secrets_of_each_kind(spark):
    rng = random.Random(11)
    random_token = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=44))
    text = f'é PassWord: "abcdefghijkl" AKIA{"Q7" * 8} {"0a9f" * 4} {random_token} ' + "Za1" * 14
    table = spark.createDataFrame([(1, text), (2, None), (3, "token=short")], "doc_id long, text string")
    found = {r["doc_id"]: [(s["kind"], text[s["start"] : s["end"]]) for s in r["spans"]] for r in secret_scan.scan_secrets(table).collect()}
    assert found[2] == found[3] == []
    assert found[1][0] == ("assign", 'PassWord: "abcdefghijkl') and [k for k, _ in found[1]] == ["assign", "access", "hex", "random"]
    assert found[1][3][1] == random_token


def test_ordinary_tokens_beside_many_random_ids_are_no_secrets(spark):
    rng = random.Random(13)
    ids = [(k, "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))) for k in range(2000)]
    slugs = [(5000, "see aaaa-bbbb-aaaa-bbbb-aaaa-bbbb-aaaa-2024"), (5001, "page-zzzz-zzzz-zzzz-zzzz-zzzz-zzzz-zzzz-1")]
    found = {r["doc_id"]: r["spans"] for r in secret_scan.scan_secrets(spark.createDataFrame(ids + slugs, "doc_id long, text string")).collect()}
    assert found[5000] == found[5001] == []
    assert sum(len(found[k]) for k, _ in ids) > 1900


def extracted(spark, pages: list[tuple]) -> dict[int, str]:
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    return {r["page_id"]: r["text"] for r in page_text.extract_main_text(table).collect()}


def test_main_text_without_boilerplate(spark):
    page = (
        "<html><head><title>t</title><script>x='</p>'</script></head><body><nav>menu</nav><div class='cookie-notice'>ok?</div><article><h1>Title &amp; more</h1>"
        "<p>First <b>part</b>\n  here<br><p>page {k}<aside>aside</aside><div>Read on our site</div><section class='comments'><p>me too</p></section></article><footer>end"
    )
    found = extracted(spark, [(k, "http://a.example/x", page.format(k=k)) for k in range(30)] + [(99, None, None), (98, "x", "plain"), (97, "x", "")])
    # Whatever the article repeats on every page is still part of it.
    assert found[7] == "Title & more\nFirst part here\npage 7\nRead on our site"
    assert (found[99], found[98], found[97]) == ("", "plain", "")
    assert page_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_template_of_a_host_without_marked_articles(spark):
    rng = random.Random(21)
    frame = "<div id=top><p>Our kitchen</p><p>Recipes of the week</p></div><div>{offer}</div><div id=page><h1>{title}</h1><h2>Ingredients</h2><p>{a}</p><h2>Method</h2><p>{b}</p></div><div><p>Call us</p><p>All rights reserved</p></div>"
    offer = "<p>Knives</p><p>Half price</p><p>Only today</p>"
    pages, expected = [], {}
    for k in range(90):
        title, a, b = f"Dish {k}", prose(rng, 20), prose(rng, 40)
        pages.append((k, f"http://c.example/{k}", frame.format(offer=offer if k % 3 == 0 else "", title=title, a=a, b=b)))
        expected[k] = "\n".join([title, "Ingredients", a, "Method", b])
    assert extracted(spark, pages) == expected


def test_template_classes_equal_those_of_a_plain_comparison(spark):
    rng = random.Random(22)
    pages = []
    for k in range(80):
        blocks = [f"<p>always {i}</p>" for i in range(4)] + [f"<p>own {k} {i}</p>" for i in range(3)]
        blocks[2:2] = [f"<p>some {i}</p>" for i in range(3)] if k % 2 else []
        pages.append((f"{'d' if rng.random() < 0.6 else 'e'}.example", f"<body>{''.join(blocks)}"))
    vectors: dict[tuple, list[int]] = {}
    for host in {h for h, _ in pages}:
        own = [[t.key for t in page_text.page_tokens(html)] for h, html in pages if h == host]
        for key in {key for page in own for key in page}:
            vectors.setdefault((host, tuple(key in page for page in own)), []).append(key)
    least = page_text.MIN_PAGES
    expected = {(h, frozenset(keys)) for (h, on), keys in vectors.items() if sum(on) >= least and len(keys) >= page_text.MIN_TOKENS}
    found = page_text.host_templates(spark.createDataFrame(pages, "host string, html string")).collect()
    assert {(r["host"], frozenset(c["keys"])) for r in found for c in r["classes"]} == expected and expected


def test_text_that_looks_like_boilerplate_stays():
    def text(html: str) -> str:
        return page_text.main_text(html, [])

    assert text("<article><pre><code>x = 1 <span class='token comment'># one</span></code></pre></article>") == "x = 1 # one"
    assert text("<article><div class='share-price'>12.40</div><div class='share-buttons'>post it</div></article>") == "12.40"
    assert text("<article>teaser</article><div><p>The whole story is told here</p></div>") == "teaser\nThe whole story is told here"
    assert text("<div class='no-sidebar'>wide</div><div class='left-sidebar'>links</div>") == "wide"


def test_broken_markup_is_read_as_far_as_it_goes():
    assert page_text.main_text("<p>a<![x y[<p>b", []) == "ab"
    assert page_text.main_text("<p>a<![if x]>b<![endif]></p>c", []) == "ab\nc"
    assert page_text.main_text("<p>before</p><!-- never closed <p>x</p>", []) == "before"
    rng = random.Random(23)
    for _ in range(3000):
        page_text.main_text("".join(rng.choices(["<", ">", "!", "--", "[", "]", "/", "p", "div", " ", "=", "'", "&#", "x", ";", "?", "\x00", "\ud800", "<article>", "<![CDATA["], k=12)), [])


def test_article_served_under_many_addresses_keeps_its_text(spark):
    page = "<body><p>visit {k}</p><article><h1>{title}</h1><p>Its only part</p></article></body>"
    copies = [(k, f"http://b.example/?from={k}", page.format(k=k, title="Copied")) for k in range(120)]
    others = [(k, f"http://b.example/{k}", page.format(k=k, title=f"Other {k}").replace("only", str(k))) for k in range(120, 145)]
    found = extracted(spark, copies + others)
    assert found[7] == "Copied\nIts only part" and found[129] == "Other 129\nIts 129 part"


def test_columns_of_any_name_pass_through(spark, rows):
    names = ["_id", "_version", "_dropped", "_of", "_extra", "_found", "version", "gone", "found_id", "Gone_"]
    table = spark.createDataFrame([(r[0], r[1], *range(len(names))) for r in rows], ", ".join(["doc_id long", "text string", *(f"{n} long" for n in names)]))
    benchmark = spark.createDataFrame([(1, rows[3][1])], "item_id long, text string")
    for kept in (line_dedup.drop_shared_lines(table), jaccard.drop_similar(table), decontamination.drop_contaminated(table, benchmark)):
        assert kept.columns[: len(table.columns)] == table.columns
        found = kept.collect()
        assert found and all(tuple(r)[2 : 2 + len(names)] == tuple(range(len(names))) for r in found)


def test_equal_texts_share_a_shard(spark):
    many = spark.range(30_000).selectExpr("id as doc_id", "if(id % 2 = 0, 'copied text', concat('text ', cast(floor(id / 4) as string))) as text")
    placed = sharding.shard_documents(many, 8).collect()
    shards: dict[int, set[int]] = {}
    for r in placed:
        shards.setdefault(r["text_crc32"], set()).add(r["shard"])
    assert len(placed) == 30_000 and sorted(map(len, shards.values()))[-2:][0] == 1


def test_attention_probabilities_add_up_and_see_no_later_token():
    rng = np.random.default_rng(1)
    tokens = np.tile([2, 3, 4, 5, 1], 400)
    inputs = np.concatenate([[1], tokens[:-1]])
    ends = np.arange(50, 2001, 50)
    model = attention.train(inputs, tokens, ends, 6, steps=200)
    assert np.exp(model.log_probabilities(inputs, tokens, ends)).mean() > 0.8
    total = sum(np.exp(model.log_probabilities(inputs, np.full(len(tokens), t), ends)) for t in range(6))
    assert np.allclose(total, 1, atol=1e-4)
    later = inputs.copy()
    later[31:50] = rng.integers(1, 6, 19)
    assert np.allclose(model.log_probabilities(inputs, tokens, ends)[:31], model.log_probabilities(later, tokens, ends)[:31])


def test_learning_holds_few_texts_and_credits_at_once(monkeypatch):
    monkeypatch.setattr(language_model, "CHUNK", 100)
    texts = [None, "", "A b\tc", *["some words " * 4] * 50, "long " * 100, "end"]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    chunks = [(rows.num_rows, list(found)) for rows, found in language_model._chunks(iter([batch, batch.slice(0, 0)]))]
    assert [found for _, part in chunks for found in part] == [words(t) for t in texts]
    assert max(n for n, _ in chunks) <= 5

    credits = attention.Credits.none(30)
    for k, table in enumerate(vars(credits).values()):
        table[:-1] = np.random.default_rng(k).random(table[:-1].shape)
    credits.distance[:] = 3
    parts = list(credits.rows(count=7))
    assert max(len(tokens) for tokens, _ in parts) == 7
    again = attention.Credits.of_rows(30, *map(np.concatenate, zip(*parts)))
    assert all(np.array_equal(a, b) for a, b in zip(vars(credits).values(), vars(again).values(), strict=True))


def test_language_model_learns_from_every_document(spark, ranks, monkeypatch):
    texts = [f"word{k} and other{k % 7} words" for k in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned, learn = [], attention.AttentionModel.learn
    monkeypatch.setattr(language_model, "START_PASSAGES", 20)
    monkeypatch.setattr(attention.AttentionModel, "learn", lambda model, credits: (learned.append(credits.given.sum()), learn(model, credits)))
    language_model.score_documents(docs, ranks)
    scorer = language_model.Scorer(ranks, None, np.zeros(0, np.int64), np.zeros((0, 1)), np.zeros(1))
    scorer.prepare()
    training = [r["text"].encode().split() for r in docs.where(~language_model.is_held_out(docs["doc_id"])).collect()]
    subwords = scorer.layout(*scorer.sequence(training))[1]
    assert math.isclose(learned[-1], len(subwords), rel_tol=1e-3)


def test_scores_and_base_of_texts(docs, rows, empty, ranks):
    import zlib

    held = {r[0]: zlib.crc32(str(r[0]).encode()) % 7 == 2 for r in rows}
    counts = Counter(w for r in rows if not held[r[0]] for w in [*words(r[1]), None])
    total, distinct = sum(counts.values()), len(counts)
    scored = {r["doc_id"]: r for r in language_model.score_documents(docs, ranks).collect()}
    assert len(scored) == len(rows)
    for doc_id, text, *_ in rows:
        tokens, row = [*words(text), None], scored[doc_id]
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens), rel_tol=1e-9)
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (held[doc_id], len(tokens), sum(w in counts for w in tokens), total)
        assert row["score"] < 0
    assert language_model.score_documents(empty, ranks).count() == 0


def test_probabilities_of_all_texts_add_up_to_at_most_one(spark, ranks, monkeypatch):
    rng = random.Random(31)
    vocabulary = ["the", "there", "a", "an", "thing", "re", "é", "x-1", "\u00a0y"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 3))) for _ in range(400)]
    texts += ["", *vocabulary, *(f"{a} {b}" for a in vocabulary for b in vocabulary)]
    table = spark.createDataFrame([(k, t, "en" if k % 3 else "fr") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    # With the second figure, most of the words are not common, and their counts are joined.
    for common in (language_model.COMMON_WORDS, 6):
        monkeypatch.setattr(language_model, "COMMON_WORDS", common)
        scores = {texts[r["doc_id"]]: r["score"] for r in language_model.score_documents(table, ranks).collect()}
        assert 0.5 < sum(10**score for text, score in scores.items() if len(text.split(" ")) <= 2) <= 1
