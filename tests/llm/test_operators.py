"""Corpus operators on small made-up rows, against plain statements of what they return."""

import hashlib
import math
import os
import random
import re
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from corpus_pipeline import keep_one_of_each_group
from stationflow.llm.chat import format_conversations
from stationflow.llm.decontaminate import contaminated
from stationflow.llm.html_text import main_text
from stationflow.llm.packing import pack_documents
from stationflow.llm.passages import remove_repeated_passages
from stationflow.llm.quality import judge_quality
from stationflow.llm.simhash_dedup import covering_masks, near_duplicates, simhash, stars
from stationflow.llm.token_counts import count_tokens
from stationflow.llm.token_files import AddressableIds, read_documents, read_tokens, write_token_files
from stationflow.llm.tokens import TextEncoder
from stationflow.llm.toxicity import Lexicon, hostile_clauses, learn_terms, score_toxicity

DOCS = "doc_id long, text string, source string, fp string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("lex", "dun", "mir", "s", "tov", "nik")]
rng = random.Random(5)


def prose(n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, shared passages and odd rows."""
    shared, long = prose(60), prose(300)
    near = [long.replace(long.split()[k], "changed", 1) for k in (3, 150)]
    return [
        (1, long, "a"), (2, long, "a"), (5, near[0], "b"), (4, near[1], "b"), (3, prose(90) + "\n" + shared, "a"),
        (7, shared + " \t" + prose(50), "a"), (8, None, None), (9, "", "b"), (10, "one two", "b"), (11, "One two", "a"),
        (12, " ".join(["again and again the same eight words here"] * 9), "a"), (13, "  é́ <|endoftext|>\n\n\nx ", "c"),
        (14, prose(20_000), "a"), (6, shared, "b"),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(d, t, s, "clash") for d, t, s in texts], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_of(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


ODD_TEXTS = ["", " ", "Éa, Straße.b!? e\u0301, 's;", "x\u00b2, _a_, ÿ:\u0338",
    "a\n\n\nb  c   d \t \n x", "x <|endoftext|> y<|endoftext|>", "ΟΔΟΣ", "#\x1c#", "it's  we'll", "日本語 テスト", "\x85a\x85\x85b"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    encoder = TextEncoder(tokenizer(name), max_pieces=3)
    for text in ODD_TEXTS + [a + b for a in ODD_TEXTS for b in ODD_TEXTS]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids_of(tokenizer(name), text)


def test_new_words_of_a_text_are_encoded_together():
    encoder, asked = TextEncoder(tokenizer("byte_bpe_50k.json")), []
    encoder.new_ids = lambda piece: asked.append(piece) or TextEncoder.new_ids(encoder, piece)
    text = "The new words\nÀ côté of a text, à la carte\nStand together\n\nHere x\xa0 \xa0y"
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids_of(tokenizer("byte_bpe_50k.json"), text)
    assert encoder.together and not {" new", " words", "\nÀ", " côté", " à", "\nStand"} & set(asked)


def test_white_space_and_case_do_not_multiply_remembered_words():
    encoder = TextEncoder(tokenizer("word_bpe_49k.json"))
    ids = encoder.encode("Station")
    assert encoder.encode("station\n\nSTATION \t station") == 3 * ids and len(encoder) == 1


def test_common_words_stay_when_the_encoder_is_full():
    encoder = TextEncoder(tokenizer("byte_bpe_50k.json"), max_pieces=20)
    asked, new_ids = [], encoder.new_ids
    encoder.new_ids = lambda piece: asked.append(piece) or new_ids(piece)
    for k in range(100):
        encoder.encode(f" the {k}")
    assert asked.count(" the") == 1 and len(encoder) + len(encoder.older) <= 20


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_a_letter_whose_lower_case_has_a_combining_dot_is_not_cut_from_its_mark(name):
    assert np.frombuffer(TextEncoder(tokenizer(name)).encode("İ, aİ!"), "<u4").tolist() == ids_of(tokenizer(name), "İ, aİ!")


def test_token_counts_use_and_extend_the_cache(docs, texts, empty, tmp_path):
    path, cache = tokenizer("byte_bpe_50k.json"), str(tmp_path / "cache")
    for table in (docs.limit(5), docs, docs):
        found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(table, path, cache).collect()}
    assert found == {d: (len((t or "").encode()), len(ids_of(path, t))) for d, t, _ in texts}
    stored = docs.sparkSession.read.parquet(cache)
    assert stored.count() == len({t or "" for _, t, _ in texts})
    assert count_tokens(empty, path, cache).count() == 0


def test_addressable_ids_give_any_id():
    ids = np.array([0, 255, 256, 70_000, 5, 2**32 - 1] * 400 + [7], "<u4")
    held = AddressableIds(AddressableIds.pack(ids))
    assert held.all().tolist() == ids.tolist()
    assert [held[k] for k in range(len(ids))] == ids.tolist()
    assert len(AddressableIds(AddressableIds.pack(ids[:0]))) == 0


def test_token_files_round_trip(docs, texts, empty):
    path = tokenizer("byte_bpe_50k.json")
    found = sorted(read_documents(write_token_files(docs, path, 0, segment_tokens=500)).collect())
    start = 0
    for row, (doc_id, text, _) in zip(found, sorted(texts, key=lambda t: t[0]), strict=True):
        ids = ids_of(path, text) + [0]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, start, ids)
        start += len(ids)
    assert read_documents(write_token_files(empty, path, 0)).count() == 0


def test_tokens_are_read_by_position(spark, docs, texts):
    path = tokenizer("byte_bpe_50k.json")
    segments = write_token_files(docs, path, 0, segment_tokens=300)
    ids = [x for _, t, _ in sorted(texts, key=lambda r: r[0]) for x in ids_of(path, t) + [0]]
    wanted = [0, 1, len(ids) - 1, *rng.sample(range(len(ids)), 200)]
    asked = spark.createDataFrame([(p,) for p in wanted + [wanted[5], len(ids), -1, None]], "position long")
    found = read_tokens(segments, asked).collect()
    assert len(found) == len(set(wanted)) and {r.position: r.token_id for r in found} == {p: ids[p] for p in wanted}
    assert read_tokens(segments, asked.limit(0)).count() == read_tokens(segments.limit(0), asked).count() == 0


def test_conversations_match_brute_force(spark):
    """Random turns from few texts, so that many conversations begin others; all are made up for this test."""
    own = random.Random(9)
    talks = {c: [(own.choice(("user", "assistant")), own.choice(("yes", "no"))) for _ in range(own.randint(1, 5))] for c in range(150)}
    rows = [(c, k, *turn) for c, talk in talks.items() for k, turn in enumerate(talk)]
    kept = {
        c: "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in talk)
        for c, talk in talks.items()
        if not any(o[: len(talk)] == talk and (len(o) > len(talk) or d < c) for d, o in talks.items())
    }
    docs = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("chunk", F.lit("clash"))
    assert {r.conv_id: r.text for r in format_conversations(docs).collect()} == kept


@pytest.mark.parametrize("shares", [None, {"a": 1.0, "b": 5.0}])
def test_packing_places_each_token_once(docs, texts, empty, shares):
    path = tokenizer("word_bpe_49k.json")
    pieces = pack_documents(docs, path, 2, shares).collect()
    by_doc, taken = defaultdict(list), []
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(by_doc[p.doc_id]) and p.offset + p.length <= 4096
        by_doc[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        taken += range(p.sequence_id * 4096 + p.offset, p.sequence_id * 4096 + p.offset + p.length)
    assert by_doc == {d: ids_of(path, t) + [2] for d, t, _ in texts}
    assert sorted(taken) == list(range(len(taken)))
    assert pack_documents(empty, path, 2).count() == 0


@pytest.mark.parametrize("shares", [None, {"a": 3.0, "b": 1.0}])
def test_packing_keeps_documents_whole_and_sources_at_their_shares(spark, shares):
    own = random.Random(3)
    sources = [own.choice("aaaaaabbbc") for _ in range(600)]
    rows = [(k, prose(own.choice((5, 60, 300, 900)) if k % 100 else 9000), s) for k, s in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    pieces = sorted(pack_documents(docs, tokenizer("word_bpe_49k.json"), 2, shares).collect(), key=lambda p: (p.sequence_id, p.offset))
    for p in pieces:
        assert p.start + p.length == p.doc_tokens or p.offset + p.length == 4096 or (p.start + p.length) % 4096 == 0
    totals, given = defaultdict(int), defaultdict(int)
    for p in pieces:
        totals[p.source] += p.length
    wanted = {s: (shares or totals).get(s, 1.0) for s in totals}
    for p in pieces:
        given[p.source] += p.length
        if max(given[s] / wanted[s] for s in totals) > min(totals[s] / wanted[s] for s in totals):
            break  # the first source has run dry
        # Any two sources are level but for what the next turn of each would bring.
        for s in totals:
            ahead = given[p.source] / wanted[p.source] - given[s] / wanted[s]
            assert ahead <= 4096 / wanted[s] + 1e-9
    else:
        assert given == totals


def brute_simhash(text, k):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(docs, texts, empty):
    prints = {d: brute_simhash(t, 4) for d, t, _ in texts}
    assert all(simhash(t, 4) == prints[d] for d, t, _ in texts)
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: (r.fp % 2**64, r.component_id) for r in near_duplicates(docs).collect()} == {
        d: (prints[d], group[d]) for d in prints
    }
    assert near_duplicates(empty).count() == 0


def test_one_row_of_each_group_stays(spark, empty):
    a, b, c = prose(80), prose(80), prose(80)
    rows = [(1, a, "y"), (1, a, "x"), (1, b, "x"), (2, a, "x"), (None, a, "x"), (None, c, "x"), (None, c, "x"), (None, c, "w"), (3, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = [tuple(r) for r in keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a, "x"), (1, b, "x"), (None, c, "w"), (3, None, "x")], key=str)
    assert keep_one_of_each_group(spark, empty, "").count() == 0


def test_masks_cover_every_pair_within_the_radius():
    masks = covering_masks(4)
    for _ in range(3000):
        differing = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not mask & differing for mask in masks)


def test_stars_connect_chains():
    assert len(list(stars(np.array([0, 15, 255, 4095, 2**40 - 1]), 4))) == 3


def test_passages_match_brute_force(docs, texts, empty):
    first = {}
    words = {d: WORD.findall(t or "") for d, t, _ in texts}
    for d in sorted(words):
        for i in range(len(words[d]) - 12):
            first.setdefault(tuple(words[d][i : i + 13]), d)
    for row in remove_repeated_passages(docs).collect():
        own, gone = words[row.doc_id], set()
        for i in range(len(own) - 12):
            if first[tuple(own[i : i + 13])] < row.doc_id:
                gone.update(range(i, i + 13))
        assert (row.n_words, row.n_removed, row.fp) == (len(own), len(gone), "clash")
        assert WORD.findall(row.text or "") == [w for i, w in enumerate(own) if i not in gone]
    assert remove_repeated_passages(empty).count() == 0


def test_quality_counts_and_verdicts(docs, texts, empty, spark):
    found = {r.doc.doc_id: r for r in judge_quality(docs).where("n_words >= 0").collect()}
    for d, text, _ in texts:
        words, runs, covered = WORD.findall(text or ""), defaultdict(list), set()
        for i in range(len(words) - 7):
            runs[tuple(words[i : i + 8])].append(i)
        for starts in runs.values():
            covered.update(k for i in starts if len(starts) > 1 for k in range(i, i + 8))
        assert (found[d].n_words, found[d].n_repeat_words) == (len(words), len(covered))
        assert found[d].base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert judge_quality(empty).count() == 0
    lines = "some line of words that is long enough\n" * 2 + " \n \nanother line with # and * in it, for twenty words in all or more " + prose(40)
    row = judge_quality(spark.createDataFrame([(1, lines), (2, prose(30).replace(" ", "### "))], "doc_id long, text string"))
    one, two = row.orderBy("doc.doc_id").collect()
    assert (one.n_dup_lines, one.n_symbols, one.kept, two.kept, two.rejected_by) == (1, 2, True, False, "symbols")


def test_indented_words_are_not_long(spark):
    rows = [(1, prose(40).replace(" ", "\n" + " " * 60)), (2, prose(300).replace(" ", "-") + " " + prose(25))]
    found = {r.doc.doc_id: r.rejected_by for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: None, 2: "long_words"}


def test_leaks_are_found_whatever_the_case(spark, empty):
    items = [(k, prose(40)) for k in range(12)] + [(50, "tiny item"), (51, None)]
    words = items[3][1].split()
    edited = " ".join(words[:2] + ["other"] + words[3:])
    rows = [
        (1, prose(80) + " " + items[0][1].upper().replace(" ", ", ") + prose(30)), (2, prose(200)), (3, prose(9) + " " + edited),
        (4, " ".join(items[5][1].split()[:20])), (5, "Tiny, item!"), (6, None), (7, ""), (None, items[1][1]),
        (8, items[6][1] + " " + items[7][1]),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()}
    assert found == {(1, 0), (3, 3), (5, 50), (8, 6), (8, 7)}
    assert contaminated(empty, benchmark).count() == contaminated(docs, benchmark.limit(0)).count() == 0


def test_leaks_cut_at_one_end_are_found(spark):
    """Copies keep just enough of the item, at its start or end, with other text around them."""
    own = random.Random(11)
    some = lambda n: [own.choice(VOCABULARY) for _ in range(n)]
    items = [some(own.randint(15, 59)) for _ in range(150)]
    rows = []
    for k, words in enumerate(items):
        n = math.ceil(0.8 * (len(words) - 4)) + 4
        rows.append((k, " ".join(some(30) + (words[:n] if k % 2 else words[-n:]) + some(30))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()} == {(k, k) for k in range(150)}


def test_only_longest_conversations_are_rendered(spark):
    """The turns are made up for this test."""
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "<|im_end|> ok")]
    rows = [(c, k, *talk[k]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 3)) for k in range(n)]
    rows += [(5, 0, "user", "other"), (5, 0, "user", "other"), (6, None, None, None), (None, 0, "user", "hi")]
    rows += [(7, k, "user", str(k)) for k in range(600)]
    found = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.conv_id, r.n_turns) for r in found) == [(2, 4), (5, 1), (6, 1), (7, 600)]
    long = next(r.text for r in found if r.conv_id == 7)
    assert long == "".join(f"<|im_start|>user\n{k}<|im_end|>\n" for k in range(600))
    assert next(r.text for r in found if r.conv_id == 2).endswith("<|im_start|>assistant\n<| im_end |> ok<|im_end|>\n")


def test_main_text_leaves_out_the_page_around_it():
    body = "".join(f"<p>Paragraph {k} with <a href='/x'>a link</a> &amp;\n more   text, {prose(40)}" for k in range(4))
    page = (
        "<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body><nav><a href=/>Home</a></nav><header>Site</header>"
        f"<div class='cookie-notice'>We use cookies</div><article><h1>Title</h1>{body}</article>"
        f"<section id=comments><p>{prose(90)}</p></section><form>Search</form><footer>&copy;</footer></body></html>"
    )
    blocks = main_text(page).split("\n\n")
    assert blocks[0] == "Title" and len(blocks) == 5
    assert blocks[1].startswith("Paragraph 0 with a link & more text, ")
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""
    assert main_text("just text") == "just text"


@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_keeps_all_sections(tag):
    parts = [[f"Part {k}"] + [prose(50) for _ in range(5)] for k in range(3)]
    sections = "".join(f"<section><h2>{head}</h2>" + "".join(f"<p>{p}</p>" for p in rest) + "</section>" for head, *rest in parts)
    points = [prose(25) for _ in range(12)]
    listed = "<h2>Points</h2><ul>" + "".join(f"<li>{p}</li>" for p in points) + "</ul>"
    links = "<div>" + "<a href=/x>Some other page</a> " * 9 + "</div>"
    page = f"<body>{links}<{tag}><h1>Headline</h1>{sections}{listed}</{tag}>{links}<div>Imprint</div></body>"
    assert main_text(page).split("\n\n") == ["Headline", *(b for part in parts for b in part), "Points", *points]


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><meta charset=utf-8><title>T</title><body>{}</body></html>",
        "<head><title>T</title>{}",
        "<body><form id=aspnet><div>{}</div></form></body>",
        "<body><div class='page has-sidebar'>{}<div class=sidebar>More</div></div></body>",
        "<body><div class=comments-open><article>{}</article><div id=comments><p>" + prose(400) + "</p></div></div></body>",
    ],
)
def test_main_text_of_pages_inside_a_wrapper(page):
    paragraphs = [prose(40) for _ in range(3)]
    assert main_text(page.format("".join(f"<p>{p}</p>" for p in paragraphs))).split("\n\n") == paragraphs


def test_names_of_sections_do_not_remove_them():
    """Sections about shares, social policy or related work are text; parts of the page with such names are not."""
    texts = [prose(40) for _ in range(6)]
    names = ("related-work", "market-share", "social-policy", "informed-consent")
    sections = "".join(f"<section id={name}><h2 id=navigation>{name}</h2><p>{t}</p></section>" for name, t in zip(names, texts))
    listed = "<ul>" + "".join(f"<li><a href=/{k}>Source {k}</a></li>" for k in range(5)) + "</ul>"
    clutter = (
        f"<div class='share-buttons'>Tell others</div><section id=comments><p>{texts[5]}</p></section><aside>{texts[5]}</aside>"
        f"<div class='sidebar'>{texts[5]}</div><div class='more-related'><a href=/x>Other page</a> <a href=/y>And another</a></div>"
    )
    page = f"<body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>{texts[4]}</p>{sections}{listed}{clutter}</article></body>"
    wanted = ["Title", texts[4], *(x for pair in zip(names, texts) for x in pair), *(f"Source {k}" for k in range(5))]
    assert main_text(page).split("\n\n") == wanted


def test_unmatched_end_tags_take_linear_time():
    def seconds(levels: int) -> float:
        start = time.process_time()
        assert main_text("<div>" * levels + "some text" + "</section></i>" * levels) == "some text"
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 40 * max(seconds(4000), 0.02)


def test_toxicity_learns_words_and_weighs_clauses(spark):
    """The hostile words are made up for this test."""
    rows = [(prose(40) + " you" + (f" grobian{rng.choice(VOCABULARY)} " if k % 4 == 0 else " ") + prose(9), int(k % 4 == 0)) for k in range(300)]
    terms, prior = learn_terms(spark.createDataFrame(rows + [(None, 1), ("x", None)], "text string, toxic int"))
    assert terms and all(term.startswith("grob") for term in terms)
    scores = lambda text: sum(hostile_clauses(text, Lexicon(terms)))
    plain = scores("such a grobiano")
    assert scores("you are a grobiano") > plain > scores("he said grobiano") > scores("not a grobiano") > scores("nice words") == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "You grobianx!"), (4, "You grobianx! " + prose(5000)), (None, "fine")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_toxicity(odd, terms, prior).collect()}
    assert found[1] == found[2] == found[4] == found[None] < 0.5 < 0.7 < found[3]


def test_threats_need_a_verb_and_its_target():
    """The threats are made up for this test."""
    weight = lambda text: sum(hostile_clauses(text, Lexicon({"kill": 5.0})))
    for text in ("We kill the process.", "You can kill the job", "Shoot! You", "vous devez tuer le processus", "it may hurt", "I will kill your process",
                 "You should kill your idle jobs", "a stable tour, tu vois", "la mesa de mate"):
        assert weight(text) == 0
    threats = ("I will kill you", "they hurt all of you", "ich werde dich töten", "je vais vous tuer", "te voy a matar",
               "I killed you", "I am killing you", "ich töte dich", "je te tuerai", "te mataré")
    assert all(weight(text) >= 4 for text in threats)
    assert 0 < weight("I will not kill you") < weight("he said he would kill you") < 4


def test_long_texts_do_not_hide_a_toxic_passage(spark):
    """The hostile word is made up for this test."""
    clean = ". ".join(prose(20) for _ in range(150))
    rows = [(1, f"{clean}. You grobian! A grobian. Such a grobian. {clean}"), (2, clean)]
    scored = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), {"grobian": 7.0}, -2.0)
    found = {r.doc_id: r.score for r in scored.collect()}
    assert found[2] < 0.5 < 0.7 < found[1]


def test_kept_digest_is_of_words_joined_by_one_space(spark, tmp_path):
    from stationflow.llm.queries import passage_removal

    rows = [(1, " a \t b\n"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r.kept_sha256 for r in passage_removal(spark, str(tmp_path)).collect()}
    assert found == {1: hashlib.sha256(b"a b").hexdigest(), 2: hashlib.sha256(b"").hexdigest()}
