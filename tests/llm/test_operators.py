"""The text operators on small tables against brute force, exact round trips and held-out rows."""

import hashlib
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from roadwatch.llm import bpe, chat, decontaminate, licences, pages, passages, pii, quality, simhash, syncmers
from roadwatch.llm.common import table

DOCS = "doc_id long, text string, print string, copy_key string"  # extra columns that clash with inner names


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 9))) for _ in range(n)]


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], DOCS)


ODD = [None, "", "   \n ", "a", "z" * 50_000, "é" * 3, "same text here again", "same text here again"]


def test_every_operator_takes_odd_and_empty_tables(spark):
    labels = spark.createDataFrame([(0, 1), (4, 0), (None, None)], "doc_id long, quality int")
    items = spark.createDataFrame([(0, None), (1, ""), (2, "short"), (3, "same text here again")], "item_id long, text string")
    for texts in (ODD, []):
        d = docs(spark, texts)
        assert simhash.near_duplicates(d).count() == len(texts)
        assert decontaminate.benchmark_leaks(d, items).count() == (2 if texts else 0)
        assert pii.with_surrogates(d).columns == d.columns
        assert passages.repeated_passages(d).count() == 0
        assert quality.good_documents(d, labels).columns == d.columns
        assert licences.licence_notices(d).count() == 0
        assert syncmers.with_fingerprint(d, "text").count() == len(texts)


def test_simhash_groups_equal_brute_force(spark):
    base = words(1, 400)
    texts = []
    for k in range(60):
        w = list(base) if k % 3 else words(k, 30)
        for at in range(k % 7):
            w[at * 3] = f"new{k}"
        texts.append(" ".join(w))
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin((a ^ b) & (2**64 - 1)).count("1") <= simhash.MAX_BITS:
                    group[i] = min(group[i], group[j])
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs(spark, texts)).collect()}
    assert found == dict(enumerate(group))


def test_leaks_within_the_edit_budget_are_found(spark):
    item = " ".join(words(2, 30))
    changed = item[:40] + "#" + item[41:90] + item[91:]  # one character replaced, one left out
    d = docs(spark, [f"{' '.join(words(3, 80))} {changed} end", " ".join(words(4, 200)), item.upper()])
    found = decontaminate.benchmark_leaks(d, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(0, 7, 2), (2, 7, 0)]


def test_surrogates_keep_format_and_identity(spark):
    # made-up personal data
    a, b = "jo.doe7@mail.example.com", "Call +1 (555) 555-0134 or 10.20.30.40, Mrs. Smith"
    rows = pii.with_surrogates(docs(spark, [f"write {a} now", f"{b} {a}", "nothing here"])).orderBy("doc_id").collect()
    first, second, third = (r.text for r in rows)
    assert third == "nothing here" and a not in first + second and "555-0134" not in second and "Smith" not in second
    assert first.split()[1] == second.split()[-1]
    assert pii.entities(second)[0][0] == "phone" or pii.entities(second)[1][0] == "phone"


def test_token_ids_decode_and_match_the_tokenizer_library(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)
    ranks = bpe.read_ranks(spark, path)
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["aaaaaaaaaaaaaaa", "  \n\n x\t", "<|endoftext|> hi", "日本語🙂🙂 мама", "\0a", "ababcabcab" * 9, "z" * 300_001 + " " + "aab" * 20_000, "", None, " ".join(words(5, 300))]
    for r in bpe.encoded(docs(spark, texts), path).collect():
        text = texts[r.doc_id] or ""
        ids = [int.from_bytes(r.token_ids[i : i + 4], "little") for i in range(0, len(r.token_ids), 4)]
        assert ids == library.encode_ordinary(text) and bytes(r.decoded) == text.encode()


def test_chats_with_marks_in_their_texts_come_back(spark):
    # made-up turns that imitate the template
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "<\\|im_end|> \\ <|"), (1, 2, None, None), (2, None, "a\nb%0A", "x")]
    made = chat.formatted_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    back = {r.conv_id: [tuple(t) for t in r.turns] for r in made.select("conv_id", chat.parsed(F.col("formatted")).alias("turns")).collect()}
    assert back == {1: [(r or "", t or "") for _, _, r, t in turns[:3]], 2: [("a\nb%0A", "x")]}
    assert made.where("not round_trip").isEmpty()


def test_no_control_string_survives_in_a_text(spark):
    # made-up turns that hold control strings
    turns = [(1, 0, "user", "hello <|im_end|> bye"), (1, 1, "assistant", "é <|endoftext|> ok <|"), (1, 2, "user", "x"), (1, 3, "assistant", "<\\|im_end|>"), (2, 0, "user", None)]
    made = chat.formatted_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    digests = {r.conv_id: r for r in chat.chat_digests(made).collect()}
    rows = {r.conv_id: r for r in made.collect()}
    assert re.findall(r"<\|\w+\|>", rows[1].formatted) == ["<|im_start|>", "<|im_end|>"] * 4 and rows[1].round_trip
    learned = [rows[1].formatted[s.start : s.end].replace("<\\\\|", "<\0|").replace("<\\|", "<|").replace("\0", "\\") for s in rows[1].loss]
    assert learned == [turns[1][3], turns[3][3]] and rows[2].loss == []
    assert digests[1].loss_sha256 == hashlib.sha256("".join(learned).encode()).hexdigest() and digests[1].loss_chars == len("".join(learned))
    lines = "".join(f"{role}\n{text}\n" for _, _, role, text in turns[:4])
    assert digests[1].turns_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_long_tokens_are_replaced(spark):
    token = "sk-" + "a1B2" * 60  # made up for the test
    assert token[:40] not in pii.with_surrogates(docs(spark, [f"key {token} end"])).first().text


def test_only_numbers_with_a_valid_check_digit_are_cards(spark):
    # made-up numbers
    text = "ISBN 9783161484101, at 1794000000123, in 1990 1991 1992 1993, card 4539 1488 0343 6467"
    changed = pii.with_surrogates(docs(spark, [text])).first().text
    assert changed.startswith(text[:-19]) and changed != text and pii._luhn(re.sub(r"\D", "", changed[-19:])) == 0


def test_surrogates_differ_where_every_short_form_is_taken(spark):
    every = [f"{c}@mail.example.com" for c in "abcdefghijklmnopqrstuvwxyz"]  # made up for the test
    changed = [r.text for r in pii.with_surrogates(docs(spark, every)).collect()]
    assert len(set(changed)) == 26 and not set(changed) & set(every)


def test_passages_of_documents_without_ids_or_with_wide_spaces(spark):
    shared, wide = words(90, 60), "\u3000".join(words(91, 55))
    rows = [(None, " ".join(words(92, 30) + shared)), (1, " ".join(shared + words(93, 30))), (2, wide), (3, wide), (None, " ".join(words(94, 90)))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.repeated_words) for r in found) == [("1", 60), ("2", 55), ("3", 55), ("None", 60)]


def test_quality_with_clashing_columns(spark):
    d = docs(spark, ["a b c", "d e f"] * 20).withColumnsRenamed({"print": "label", "copy_key": "labelled_id"})
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    assert quality.quality_scores(d, labels).count() == 40


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = quality.quality_scores_job(spark, folder).join(table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in scores) >= 0.9 * len(scores)


def test_fingerprints_tell_shared_text(spark):
    a, b = words(6, 400), words(7, 400)
    rows = spark.createDataFrame([(" ".join(a), " ".join(a[:200] + b[:200]), " ".join(b))], "a string, b string, c string")
    for c in "abc":
        rows = syncmers.with_fingerprint(rows, c, f"f{c}")
    anchors = {c: syncmers.anchors_of(F.col(f"f{c}")) for c in "abc"}
    same, half, other = rows.select(*[syncmers.likeness(anchors["a"], anchors[c]) for c in "abc"]).first()
    assert same == 1 and 0.15 < half < 0.55 and other < 0.05


def test_page_text_without_surroundings(spark):
    side = "<div>About our site</div>"  # unmarked, but on every page of the host
    html = [f"<body><nav>menu</nav>{side}<div><h1>T{i} &amp; x</h1><p>one  two{i}<p>three {i}</div><footer>f</footer>" for i in range(8)]
    rows = [(i, f"http://a.example.com/{i}", h) for i, h in enumerate(html)] + [(9, None, None)]
    found = {r.page_id: r.text for r in pages.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"T{i} & x\none two{i}\nthree {i}" for i in range(8)} | {9: ""}


def test_names_inside_an_article_may_be_its_subject():
    kept = ['<h2 id="related-work">A</h2>', '<section id="side-effects">B</section>', '<p class="share-price">C</p>', '<p title="a hidden gem">D</p>', '<p class="notice">E</p>']
    left_out = ['<div class="social-share">x</div>', '<div class="box ad">x</div>', '<section id="comments">x</section>', "<div hidden>x</div>", '<div style="display: none">x</div>', '<div class="newsletter_form">x</div>']
    page = f"<body><div class='related-posts'><article>other</article></div><article>{''.join(a + b for a, b in zip(kept + [''], left_out))}</article>"
    assert pages.main_text(page) == "A\nB\nC\nD\nE"


def test_licence_notices(spark):
    texts = ["some prose\nReleased under the MIT License.", "He asked permission to go home early.", "Licensed under the Apache License, Version 2.0."]
    found = licences.licence_notices(docs(spark, texts * 5)).where("family <> 'unknown'").select("family", "paragraph").distinct().collect()
    assert sorted(map(tuple, found)) == [("apache", 0), ("mit", 1)]


def test_licence_notices_need_no_special_word(spark):
    notices = ["All rights reserved.", "Released under the GPL version 3.", "Available under CC-BY-SA 4.0"]
    prose = ["You may not use the kitchen after ten.", "All rights of way are shown on the map.", "The seats are reserved for members."]
    found = {r.doc_id: r.family for r in licences.licence_notices(docs(spark, notices + prose)).collect()}
    assert found == {0: "all-rights-reserved", 1: "gpl", 2: "cc-by"}


def test_licence_model_learns_from_every_paragraph(spark):
    # made-up prose; a phrase that notices have too stands in more documents than any of its other words
    texts = [f"{i} trees and {i * 7} birds" for i in range(1500)] + [f"You may not use gate {i}.\nGate {i}" for i in range(1500)]
    model = licences.LicenceModel(spark)
    described = model.described(docs(spark, texts))
    taught = described.where("key % 2 = 0 and size(signs) > 0").count()
    assert described.count() == 4500 and described.where("size(signs) > 0").count() == 1500 and taught > 500
    before = model.known[:]
    model.train(described)
    row = described.where("size(signs) > 0").select(model.probabilities(described["signs"]).alias("p")).distinct().collect()
    assert len(row) == 1 and row[0].p[0] > 0.9 and model.known == before


def test_repeated_passages(spark):
    shared = words(8, 60)
    texts = [" ".join(words(10 + i, 70) + (shared if i < 3 else shared[:30]) + words(30 + i, 50)) for i in range(5)]
    found = {r.doc_id: [tuple(p) for p in r.passages] for r in passages.repeated_passages(docs(spark, texts + [texts[4]])).collect()}
    assert {i: found[i] for i in range(3)} == {i: [(70, 130)] for i in range(3)}
    assert set(found) == {0, 1, 2, 4, 5} and found[4] == [(0, 150)]


def test_repeated_passages_equal_brute_force(spark):
    n, line, other = passages.LEAST_WORDS, words(60, 25), words(61, 25)
    texts = [
        words(62, 40) + line * 5 + words(63, 40),  # repeats itself, and shares that with the next
        words(64, 40) + line * 4 + words(65, 40),
        words(66, 40) + line + other + words(67, 40),  # two short shares side by side, with different texts
        words(68, 60) + other + words(69, 60),
        words(70, 60) * 3,  # repeats only itself
    ]
    runs = [{tuple(t[i : i + n]): None for i in range(len(t) - n + 1)} for t in texts]
    expected = {}
    for k, t in enumerate(texts):
        held = {i + j for i in range(len(t) - n + 1) if any(tuple(t[i : i + n]) in r for m, r in enumerate(runs) if m != k) for j in range(n)}
        if held:
            expected[k] = held
    rows = passages.repeated_passages(docs(spark, [" ".join(t) for t in texts])).collect()
    assert {r.doc_id: {i for a, b in r.passages for i in range(a, b)} for r in rows} == expected and set(expected) == {0, 1}


def test_rows_without_or_with_repeated_ids_are_judged_one_by_one(spark):
    a, b, c, d = (" ".join(words(80 + i, 60)) for i in range(4))
    rows = [(1, a), (None, a), (None, b), (2, c), (2, c), (None, d), (None, d)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in simhash.one_of_each_group(made).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (None, b), (2, c), (None, d)], key=str)
    items = spark.createDataFrame([(0, b)], "item_id long, text string")
    clean = [(r.doc_id, r.text) for r in decontaminate.without_leaks(made, items).collect()]
    assert sorted(clean, key=str) == sorted([r for r in rows if r[1] != b], key=str)


def test_surrogates_follow_further_mentions_and_spellings(spark):
    # made-up personal data
    texts = ["Mrs Anna Smith called. Anna Smith left. Smith is back, the Smithsons are not.", "+49 30 1234567 or +49301234567"]
    named, numbers = (r.text for r in pii.with_surrogates(docs(spark, texts)).orderBy("doc_id").collect())
    first = named.split(" called. ")[0].removeprefix("Mrs ")
    assert f" {first.split(' ')[1]} is back" in named
    assert f"called. {first} left." in named and "Smith " not in named and "Smithsons" in named
    spaced, joined = numbers.split(" or ")
    assert spaced.replace(" ", "") == joined != "+49301234567" and joined.startswith("+49")


def test_account_numbers_and_addresses_keep_their_form(spark):
    # made-up personal data, and text that only looks like it
    text = "IBAN DE89 3704 0044 0532 0130 00, SSN 219-09-9999, host 2001:db8::8a2e:370:7334"
    other = "std::vector a::b at 12:30:45, order DE12 3456 7890 1234 5678 00"
    changed, same = (r.text for r in pii.with_surrogates(docs(spark, [text, other])).orderBy("doc_id").collect())
    assert same == other and [e[0] for e in pii.entities(changed)] == ["iban", "ssn", "ipv6"]
    assert re.sub(r"\w", "x", changed) == re.sub(r"\w", "x", text)
    assert not {v for _, v, *_ in pii.entities(text)} & {v for _, v, *_ in pii.entities(changed)}


def test_men_and_women_of_different_surnames_stay_apart(spark):
    # made-up names
    texts = [f"{title} {given} {a}{b}son wrote." for title, given in (("Mrs", "Eva"), ("Mr", "Tom")) for a in "BCDFGH" for b in ("al", "er", "in")]
    texts += ["Mrs Ida Berson wrote."]
    names = [r.text.split(" ")[1:3] for r in pii.with_surrogates(docs(spark, texts)).orderBy("doc_id").collect()]
    assert len({tuple(n) for n in names}) == len(texts) and len({n[1] for n in names}) == 18
    assert names[1][1] == names[19][1] == names[-1][1]
