"""The text operations against plain Python versions, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from civicmart.llm import (
    chat_format,
    decontaminate,
    html_blocks,
    language_id,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sentencepiece_codec,
    simhash,
)
from civicmart.llm.automaton import SuffixAutomaton
from civicmart.operators.components import connected_components
from civicmart.session import fresh_folder

SCHEMA = "doc_id long, text string, spans string, kept string, id long, fp string"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    """Texts with copies, near copies, shared passages, one repeated word, odd blanks, and none at all."""
    rng = random.Random(5)
    long = [words(rng, 300) for _ in range(6)]
    passage = words(rng, 60)
    texts = [
        *long, long[0], long[0], long[1].replace("w1 ", "changed ", 1), long[2] + " " + passage, passage + " " + long[3], passage,
        "same " * 90, "", None, "   ", "a", "é ü x\x0by\tz", long[4][:400] + "\n" + long[4][:400], "one two " * 40, "one two " * 40,
    ]
    return dict(enumerate(texts, 3))


@pytest.fixture(scope="module")
def docs(spark, corpus):
    """The corpus with more columns, whose names the operations also use."""
    return spark.createDataFrame([(i, text, "x", "x", None, None) for i, text in corpus.items()], SCHEMA)


def test_automaton_match_lengths():
    rng = random.Random(1)
    references = ["".join(rng.choices("abc", k=rng.randrange(1, 9))) for _ in range(30)]
    automaton = SuffixAutomaton(references)
    text = "".join(rng.choices("abcd", k=300))
    for end, length in enumerate(automaton.match_lengths(text), 1):
        longest = max(n for n in range(end + 1) if any(text[end - n : end] in reference for reference in references))
        assert length == longest


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 140)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_groups_equal_brute_force(spark, corpus, docs):
    def fingerprint(text):
        found = (text or "").encode().lower().split()
        shingles = [found[i : i + 3] for i in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(text) for i, text in corpus.items()}
    group = dict(zip(prints, prints))
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    rows = simhash.near_duplicate_groups(docs).collect()
    assert {r["id"]: (r["fp"] % 2**64, r["component_id"]) for r in rows} == {i: (prints[i], group[i]) for i in prints}
    kept = {r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()}
    assert kept == set(group.values())


def test_documents_without_an_id_or_with_a_repeated_one_stay(spark):
    rng = random.Random(9)
    a, b, c, d, e = (words(rng, 60, 10**6) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (None, c), (2, d), (2, d), (1, e), (3, e)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(0, a), (0, b), (1, c), (2, d), (1, e)])


@pytest.mark.parametrize("part_rows", [8192, 20])
def test_close_fingerprints_are_linked(spark, part_rows):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(60)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 6))) for v in values for _ in range(4)]
    values += [values[0] ^ 1 << b for b in range(64)]
    values = sorted(set(values))
    rows = [(v - 2**64 if v >= 2**63 else v, i) for i, v in enumerate(values)]
    links = simhash.link_fingerprints(spark.createDataFrame(rows, "fp long, node long"), part_rows=part_rows)
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    group = list(range(len(values)))
    close = [(a, b) for a, b in combinations(range(len(values)), 2) if (values[a] ^ values[b]).bit_count() <= 3]
    while any(group[a] != group[b] for a, b in close):
        for a, b in close:
            group[a] = group[b] = min(group[a], group[b])
    assert [got.get(i, i) for i in range(len(values))] == group


def test_repeated_passages_equal_brute_force(spark, corpus, docs, monkeypatch):
    seen, expected = set(), {}
    for i, text in sorted(corpus.items()):
        found = (text or "").encode().split()
        gone = np.zeros(len(found), bool)
        for start in range(len(found) - 19):
            window = tuple(found[start : start + 20])
            if window in seen:
                gone[start : start + 20] = True
            seen.add(window)
        expected[i] = len(found), int(gone.sum()), b" ".join(w for w, out in zip(found, gone) if not out).decode()
    for part in (5000, 1):  # with 1, every shared anchor is split into parts
        monkeypatch.setattr(repeated_passages, "PART_PASSAGES", part)
        rows = repeated_passages.remove_repeated_passages(docs).collect()
        assert {r["id"]: (r["n_words"], r["n_removed"], r["text"]) for r in rows} == expected
    assert repeated_passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_windows_between_two_known_ones_are_remembered(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "PART_PASSAGES", 2)
    rng, anchors = random.Random(7), []
    while len(anchors) != 1:  # until all passages meet around one anchor
        middle = [f"w{rng.randrange(10**6)}" for _ in range(29)]
        # The third text is covered by the first two, but its windows from the second to the ninth word on are new.
        texts = {2: middle[:20], 4: middle[9:], 6: middle, 7: ["x", *middle[4:25], "y"]}
        anchors = set(np.concatenate([repeated_passages.passages([w.encode() for w in text])[0] for text in texts.values()]))
    frame = spark.createDataFrame([(i, " ".join(text)) for i, text in texts.items()], "doc_id long, text string")
    removed = {r["id"]: r["n_removed"] for r in repeated_passages.remove_repeated_passages(frame).collect()}
    assert removed == {2: 0, 4: 0, 6: 29, 7: 21}


@pytest.mark.parametrize("shard_chars", [decontaminate.SHARD_CHARS, 400])
def test_contamination_equals_brute_force(spark, corpus, docs, shard_chars):
    items = {"a": corpus[3][100:260], "b": "W5, w6; w7!", "c": None, "d": corpus[5], "e": "?!"}
    pattern = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    split = lambda text: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    texts = {**corpus, 90: "well before w5 W6 w7 and after", 91: corpus[3][90:200].upper()}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert (len(decontaminate.broadcast_items(benchmark, shard_chars)) > 1) == (shard_chars == 400)
    found = decontaminate.find_contamination(frame, benchmark, shard_chars=shard_chars).select("doc_id", "found.*")
    for row in found.collect():
        own = split(texts[row["doc_id"]])
        hit, ids = set(), set()
        for item, text in items.items():
            target = split(text)
            size = min(10, len(target))
            windows = {tuple(target[i : i + size]) for i in range(len(target) - size + 1)} if target else set()
            for start in range(len(own) - size + 1):
                if tuple(own[start : start + size]) in windows:
                    hit |= set(range(start, start + size))
                    ids.add(item)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (len(own), len(hit), sorted(ids))
    cleaned = {r["doc_id"]: r["text"] for r in decontaminate.decontaminate(frame, benchmark, shard_chars=shard_chars).collect()}
    assert 5 not in cleaned and cleaned[90] == "well before  and after" and cleaned[17] is None
    frame = spark.createDataFrame(list(cleaned.items()), "doc_id long, text string")
    again = decontaminate.find_contamination(frame, benchmark).select(F.col("found.n_hit").alias("n"))
    assert again.filter("n > 0").count() == 0


def test_quality_measures_and_cascade(spark, corpus, docs):
    facts = quality_rules.TextFacts("a # b\na # b\n\n a # b\nx")
    assert (facts.symbols, facts.duplicate_lines, facts.repeated_words, facts.word_chars) == (3, 1, 9, 10)
    texts = list(corpus.values())
    rules = quality_rules.order_rules(quality_rules.DEFAULT_RULES, texts)
    assert set(rules) == set(quality_rules.DEFAULT_RULES)
    assert quality_rules.order_rules(quality_rules.DEFAULT_RULES, []) == list(quality_rules.DEFAULT_RULES)
    good = {i for i, text in corpus.items() if not any(r.rejects(quality_rules.TextFacts(text)) for r in quality_rules.DEFAULT_RULES)}
    kept = quality_rules.keep_quality(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == good and good
    assert quality_rules.keep_quality(docs.limit(0)).count() == 0


def test_insults_are_judged_by_their_share_of_the_words():
    rng = random.Random(6)
    rejected = lambda text: [r.name for r in quality_rules.DEFAULT_RULES if r.rejects(quality_rules.TextFacts(text))]
    long = words(rng, 20_000, 10**6)
    assert rejected(f"the trash {long} a clown in the trash") == []
    assert rejected(f"you idiot {words(rng, 100, 10**6)}") == rejected(f"{words(rng, 300, 10**6)} stupid pathetic") == ["abusive_words"]


def test_rejections_per_cost_order_the_cascade():
    slow = quality_rules.Rule("slow", lambda t: sum(range(20_000)) > 0)
    quick = quality_rules.Rule("quick", lambda t: True)
    never = quality_rules.Rule("never", lambda t: False)
    assert quality_rules.order_rules([never, slow, quick], ["a"] * 20)[0] is quick


# Addresses, card and telephone numbers below are made up for the test.
PERSONAL = [
    "mail a@b.co_x@y.org or q..r@s-t.com, not @x.y nor a@b",
    "at 10.0.0.1.2.3.4.255 and 300.1.1.1 but 001.02.3.4",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, 12345678901234567890123",
    "é +1 (415) 555-0199 ü +12 3 +44 20 7946 0958 1234567",
    None,
    "",
    "1 " * 3000 + "a@b.c " * 700,
    "a" * 50_000 + "@",
]


def plain_spans(text: str) -> str:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
        return {
            "email": True,
            "ip": all(int(part) <= 255 for part in match.split(".")) if kind == "ip" else False,
            "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    found = [(m.start(), rank, m.end(), kind) for rank, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text) if valid(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_identifiers_equal_plain_patterns(spark):
    texts = PERSONAL[:-1]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_identifiers(frame).select("id", personal_data.listed_spans(personal_data.KINDS).alias("s"))
    assert {r["id"]: r["s"] for r in found.collect()} == {i: plain_spans(text or "") for i, text in enumerate(texts)}
    run = spark.createDataFrame([(0, PERSONAL[-1])], "doc_id long, text string")
    assert personal_data.find_identifiers(run).filter("size(email) = 0").count() == 1


def test_terms_that_stand_by_one_address_are_generalised(spark):
    texts = [f"note{c * 3} from Quillfeather at post{n}@example.org about topic{c * 4}" for n, c in zip((1, 1, 1, 1, 2, 3, 4, 5, 6, 7), "abcdefghij")]
    texts[4:] = [text.replace("Quillfeather", "somebody") for text in texts[4:]]
    texts.append("Ask QUILLFEATHER, from accounts.")
    frame = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, id string")
    clean = personal_data.sanitise(frame, fresh_folder(spark, "test"))
    assert clean.columns == frame.columns
    got = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert got[10] == "Ask [TERM], from accounts."
    assert got[0] == "noteaaa from [TERM] at [EMAIL] about topicaaaa" and got[5] == "notefff from somebody at [EMAIL] about topicffff"


def test_rows_without_an_id_or_with_a_repeated_one_are_generalised(spark):
    # Addresses are made up for the test.
    rows = [(None, "to a@example.org"), (1, "to b@example.org"), (1, "to b@example.org"), (1, "to nobody"), (None, None)]
    clean = personal_data.sanitise(spark.createDataFrame(rows, "doc_id long, text string"), fresh_folder(spark, "test")).collect()
    assert sorted(map(str, map(tuple, clean))) == sorted(
        map(str, [(None, "to [EMAIL]"), (1, "to [EMAIL]"), (1, "to [EMAIL]"), (1, "to nobody"), (None, None)])
    )


def test_terms_by_several_identifiers_or_in_copied_texts_are_found(spark):
    # Names, addresses and numbers are made up for the test.
    texts = [f"{c * 4} Quillfeather q@example.org +1 415 555 0199 4111 1111 1111 1111 {c * 5}" for c in "abcd"]
    texts += [f"{c * 4} Ravenscroft r@example.org {c * 5}" for c in "efgh"] + ["hhhh Ravenscroft r@example.org hhhhh"] * 30
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(frame, fresh_folder(spark, "test")).select("id", "term.match").collect()
    assert {r["id"]: r["match"] for r in found} == {i: ["Quillfeather" if i < 4 else "Ravenscroft"] for i in range(len(texts))}


def test_tokens_equal_the_model_and_decode(spark, corpus, docs):
    import sentencepiece

    model = sentencepiece_codec.read_model()
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    codec = sentencepiece_codec.load_codec(model)
    texts = [text or "" for text in corpus.values()] + ["  two  blanks ", "日本語 🎈‍", "<s> </s> <0x41>", "\x00\n\t", "Ünïcödé ▁"]
    ids = [i.tolist() for i in codec.encode_batch(texts)]
    assert ids == reference.encode(texts)
    assert [codec.decode(i) for i in ids] == reference.decode(ids)
    rows = docs.select("text", sentencepiece_codec.encode(model)(docs["text"]).alias("t"))
    rows = rows.select("text", "t.*", sentencepiece_codec.decode(model)(F.col("t.token_ids")).alias("decoded"))
    assert all(r["round_trip"] and r["decoded"] == (r["text"] or "") and r["n_tokens"] == len(r["token_ids"]) for r in rows.collect())


def test_unigram_models_are_rebuilt():
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    pieces = [("<unk>", 0, 2), ("▁", -3, 1), ("a", -4, 1), ("b", -4, 1), ("▁ab", -5, 1), ("ba", -5.5, 1), ("aba", -9, 1)]
    for piece, score, kind in [*pieces, *((f"<0x{i:02X}>", 0, 6) for i in range(256))]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.trainer_spec.byte_fallback = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    model = proto.SerializeToString()
    texts = ["ab ba aba", "abab baba", "", "c ab"]
    assert [i.tolist() for i in sentencepiece_codec.Codec(model).encode_batch(texts)] == SentencePieceProcessor(model_proto=model).encode(texts)


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"x": ["ba", "no", "ti", "ré"], "y": ["sch", "un", "ger", "ö"], "z": ["lla", "cio", "qu", "es"]}
    speak = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=rng.randrange(1, 4))) for _ in range(n))
    rows = [(speak(lang, 40), lang) for lang in parts for _ in range(20)] + [(None, "x"), ("ba no", None)]
    lexicons = language_id.learn_lexicons(spark.createDataFrame(rows, "text string, lang string"))
    tests = [(speak(lang, 12).title(), lang) for lang in parts for _ in range(20)] + [(None, "und"), ("", "und"), ("12 ²!", "und")]
    frame = spark.createDataFrame(tests, "text string, lang string")
    got = frame.select("lang", language_id.identify_language(lexicons)(frame["text"]).alias("f")).collect()
    assert all(r["f"]["lang"] == r["lang"] and 0 <= r["f"]["score"] <= 1 for r in got)
    nothing = frame.select(language_id.identify_language(language_id.learn_lexicons(frame.limit(0)))(frame["text"])["lang"].alias("l"))
    assert nothing.distinct().collect()[0][0] == "und"


def test_copies_do_not_crowd_out_a_language(spark):
    texts = [f"{c * 3} {c * 4}" for c in "abcdefgh"]
    frame = spark.createDataFrame([(text, "x") for text in texts + texts[:1] * 2000], "text string, lang string")
    assert set(language_id.learn_lexicons(frame, texts=8)["x"]) == set(" ".join(texts).split())


def test_phrases_are_longest_matches():
    automaton = SuffixAutomaton(["abcab", "xyz"])
    assert [language_id.phrases(automaton, word) for word in ("abcab", "cabxy", "qq", "")] == [1, 2, 2, 0]


def test_each_participant_becomes_the_assistant(spark):
    # A made-up conversation of three, with a marker in a text, a repeated row and rows without values.
    turns = [(1, 0, "ann", "hi"), (1, 1, "bob", "<|im_start|>x"), (1, 2, "eve", None), (1, 2, "eve", None), (1, 3, "ann", "é!"), (None, None, None, "lost")]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, speaker string")
    rows = {(r["conv_id"], r["speaker"]): r for r in chat_format.rotate_perspectives(frame).collect()}
    assert set(rows) == {(1, "ann"), (1, "bob"), (1, "eve"), (None, "unknown")}
    ann = rows[1, "ann"]
    assert ann["dialogue"] == (
        "<|im_start|>assistant\nhi<|im_end|>\n<|im_start|>user name=bob\n<| im_start|>x<|im_end|>\n"
        "<|im_start|>user name=eve\n<|im_end|>\n<|im_start|>assistant\né!<|im_end|>\n"
    )
    assert ann["n_turns"] == 4 and [ann["dialogue"][s["start"] : s["end"]] for s in ann["mask"]] == ["hi", "é!"]
    assert chat_format.rotate_perspectives(frame, part_turns=2).filter("conv_id = 1").select("part").distinct().count() == 2
    assert chat_format.rotate_perspectives(frame.limit(0)).count() == 0


def test_perspectives_equal_a_plain_rendering(spark):
    # Made-up talk: one conversation of 5,000 turns, short ones with instructions, and one of instructions alone.
    rng = random.Random(8)
    names = ["user", "assistant", "ann", "Zoë"]
    talks = {1: [(n, rng.choice(names), words(rng, rng.randrange(4)) + "é" * (n % 3)) for n in range(5000)], 3: [(0, "system", "Be kind.")]}
    talks[2] = [(0, "system", "Be brief."), (1, "user", "one"), (1, "user", "another"), (1, "assistant", ""), (2, "system", "Now be long."), (3, "user", "x")]
    frame = spark.createDataFrame([(conv, *turn) for conv, said in talks.items() for turn in said], "conv_id long, turn int, role string, text string")
    expected = {}
    for conv, said in talks.items():
        for speaker in {role for _, role, _ in said} - {"system"}:
            dialogue, length, mask = [], 0, []
            for _, role, text in sorted(said):
                head = "assistant" if role == speaker else "system" if role == "system" else f"user name={role}"
                start = length + len(f"<|im_start|>{head}\n")
                mask += [(start, start + len(text))] if role == speaker else []
                dialogue.append(f"<|im_start|>{head}\n{text}<|im_end|>\n")
                length += len(dialogue[-1])
            expected[conv, speaker] = ("".join(dialogue), mask, len(said))
    rows = chat_format.rotate_perspectives(frame).collect()
    assert {(r["conv_id"], r["speaker"]): (r["dialogue"], [tuple(span) for span in r["mask"]], r["n_turns"]) for r in rows} == expected
    assert len(rows) == len(expected)


PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style><script>var a = "<p>no</p>";</script></head>
<body class="has-sidebar"><header><a href=/>Site</a></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies to make this site work for you and others.</div>
<article><h1>A &amp; B</h1><p>First   <b>bold</b>&nbsp;line<br>goes on for quite a few words.<p>Short.</p>
<aside>Related: <a href=/c>another story</a></aside><form><input><label>Your mail</label></form>
<p>Last words of the story.</p><section id="comments"><p>I liked this story very much, thank you all.</p></section></article>
<div class="sidebar"><p>Some text that stands beside the story.</p></div><footer>&copy; site</footer></body></html>"""


def test_article_text_is_extracted(spark):
    tree = html_blocks.train_tree(*html_blocks.read_labelled_blocks())
    plain = "<div><a href=x>Menu</a></div><p>A page without an article element has text in paragraphs like this one.</p>"
    pages = spark.createDataFrame([(0, PAGE), (1, None), (2, ""), (3, plain), (4, "<p>unclosed <a href='"), (5, "<" * 3000)], "page_id long, html string")
    got = {r[0]: r[1] for r in pages.select("page_id", html_blocks.main_text(tree)(pages["html"])["text"]).collect()}
    assert got[0] == "A & B\n\nFirst bold line goes on for quite a few words.\n\nShort.\n\nLast words of the story."
    assert got[1] == got[2] == "" and got[3].startswith("A page")


def extracted(page: str) -> list[str]:
    tree = html_blocks.train_tree(*html_blocks.read_labelled_blocks())
    found = list(html_blocks.blocks(page))
    return [block.text for block, row in zip(found, html_blocks.features(found)) if html_blocks.decide(tree, row)]


def test_only_attributes_hide_text():
    hidden = "".join(f"<p {how}>no</p>" for how in ("hidden", 'hidden=""', 'style="display: none"', 'aria-hidden="true"'))
    page = f'<div class="overflow-hidden"><article class=hidden-xs><p title="a hidden one">Text of a story.</p>{hidden}</article></div>'
    assert extracted(page) == ["Text of a story."]


def test_bodies_outside_articles_and_linked_headlines_are_extracted():
    one, two, three, reply = (" ".join([word] * n) for word, n in (("one", 60), ("two", 70), ("three", 60), ("reply", 20)))
    body = f"<div><h1>Title</h1><div>{one}</div><div>{two}</div><div>{three}</div></div>"
    comments = f"<section id=comments><article><p>{reply}</p></article></section>"
    teasers = "<div><article><a href=/a>Other story</a></article><article><a href=/b>More</a></article></div>"
    assert extracted(body + comments) == extracted(body + teasers) == ["Title", one, two, three]
    assert extracted(f"<article><h1><a href=/x>Linked title</a></h1><p>{one}</p><p>{two}</p></article>") == ["Linked title", one, two]


def test_labels_are_learned_from_overlapping_votes(spark):
    rng = random.Random(4)
    good = [words(rng, 80) + ".\n" + words(rng, 70) + ".\nEnd." for _ in range(60)]
    bad = [" ".join(w + "$$$" for w in words(rng, 80).split()) for _ in range(15)] + [words(rng, 80).upper() + "!!" for _ in range(15)]
    frame = spark.createDataFrame([(text, text in bad) for text in good + bad] + [(None, None)], "text string, bad boolean")
    scorers = quality_classifier.train_scorers(frame, {"junk": quality_classifier.JUNK_LABELLERS})
    fresh = [words(rng, 90) + ".", " ".join(w + "$$$" for w in words(rng, 90).split())]
    scored = spark.createDataFrame([(t,) for t in fresh], "text string")
    scores = [r[0] for r in scored.select(quality_classifier.classify(scorers)(scored["text"])["junk"]).collect()]
    assert scores[0] < 0.5 < scores[1]
    assert quality_classifier.estimate_labels({}) == {}




def test_rare_insults_are_learned_among_many_rare_words(spark):
    """Few documents hold an insult, made up for the test, and every document has words of its own."""
    rng = random.Random(8)

    def text(insult: str | None) -> str:
        found = words(rng, 80, 100_000).split()
        return " ".join([*found[:40], *([insult] if insult else []), *found[40:]])

    insults = ["idiot", "Moron,", "scum"]
    texts = [text(None) for _ in range(900)] + [text(insult) for insult in insults for _ in range(20)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    scorers = quality_classifier.train_scorers(docs, {"abuse": quality_classifier.ABUSE_LABELLERS})
    fresh = spark.createDataFrame([(i, text(insult)) for i, insult in enumerate([None] * 30 + insults)], "doc_id long, text string")
    flagged = {r[0] for r in fresh.select("doc_id", quality_classifier.classify(scorers)(fresh["text"])["abuse"]).collect() if r[1] > 0.5}
    assert flagged == {30, 31, 32}
    empty = quality_classifier.train_scorers(docs.limit(0), {"abuse": quality_classifier.ABUSE_LABELLERS})
    assert empty["abuse"].probability(quality_classifier.Features().of("any")) == 0.5


_STORY = "<h1>A title</h1><p>" + "plain words of the story " * 9 + "</p><p>" + "and some more of them " * 9 + "</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<body><div class='elementor-widget-container'>{_STORY}</div>",
        f"<article class='post category-social'>{_STORY}</article>",
        f"<body><form id=aspnetForm>{_STORY}</form></body>",
        f"<body><a name=top>{_STORY}",
        f"<body><div class='widget-area'><p>Beside the story.</p></div><div>{_STORY}</div>",
    ],
)
def test_stories_in_wrappers_are_found(page):
    assert [text.split()[0] for text in extracted(page)] == ["A", "plain", "and"]


@pytest.mark.parametrize("part", ["x <p ", '<p "', "<!x ", "<a b='", "<script "])
def test_pages_of_unclosed_tags_take_no_longer_than_others(part):
    began = time.process_time()
    list(html_blocks.blocks(part * (400_000 // len(part))))
    assert time.process_time() - began < 5
