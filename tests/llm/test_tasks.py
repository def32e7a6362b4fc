"""The parts that run inside tasks, against brute force and by exact round trips."""

import os
import re
import time
import tracemalloc

import numpy as np
import pytest
import xxhash

from gatekeep.llm import batches, embeddings, fingerprints, leaks, repeats, tokens, toxicity
from gatekeep.llm.components import merge_labels
from gatekeep.llm.fingerprints import near_pairs, simhash
from gatekeep.llm.languages import mixtures
from gatekeep.llm.packing import LevelPacker, Piece
from gatekeep.llm.pages import main_text, minimum_cut
from gatekeep.llm.tokens import TextEncoder, tokenizer_file
from gatekeep.llm.words import Words

TEXTS = ["", " ", "It's 12.5 km, É!", "one two\tthree\n\nfour", "<|endoftext|> x", "wörter " * 50, "a"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_those_of_whole_texts(name):
    encoder = TextEncoder(tokenizer_file(name), max_words=3)
    whole = encoder._tokenizer.encode_batch(TEXTS, add_special_tokens=False)
    for _ in range(2):  # the second time with words remembered or forgotten
        ids, sizes = encoder.encode([t.encode() for t in TEXTS])
        assert sizes.tolist() == [len(e.ids) for e in whole]
        assert ids.tolist() == [i for e in whole for i in e.ids]


def test_packer_uses_every_piece_once_and_leaves_one_gap():
    rng = np.random.default_rng(0)
    packer, sizes, windows = LevelPacker(64), rng.integers(1, 64, 500), []
    for i, n in enumerate(sizes.tolist()):
        if full := packer.place(Piece(i, 0, n)):
            windows.append(full)
    assert all(sum(p.length for p in w) == 64 for w in windows)
    windows += packer.settle()
    assert packer.n_open == 0
    assert sum(sum(p.length for p in w) < 64 for w in windows) <= 1
    tokens = sorted((p.document, k) for w in windows for p in w for k in range(p.start, p.start + p.length))
    assert tokens == [(i, k) for i, n in enumerate(sizes.tolist()) for k in range(n)]


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_bit_planes_find_the_pairs_that_brute_force_finds(radius):
    rng = np.random.default_rng(radius)
    prints = np.repeat(rng.integers(0, 2**63, 40).astype(np.uint64), 5)
    for _ in range(2):
        prints ^= np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64)
    ends = np.repeat([3, 120, 200], [3, 117, 80])
    found = {(int(i), int(j)) for a, b in near_pairs(prints, ends, radius) for i, j in zip(a, b)}
    far = lambda i, j: bin(int(prints[i] ^ prints[j])).count("1") > radius
    assert found == {(i, j) for i in range(200) for j in range(i + 1, ends[i]) if not far(i, j)}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The the QUICK brown fox É jumps"
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text).split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    expected = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > 5)
    one = xxhash.xxh64_intdigest("a b", 42)
    assert simhash([text.encode(), b"", b" A\tb "], 3).tolist() == [expected, 0, one]


def test_long_texts_are_read_in_parts(monkeypatch):
    text = " ".join(f"w{i % 977}" for i in range(3_000)).encode()
    parts = np.random.default_rng(1).normal(size=toxicity.BUCKETS + 1)
    encoder = TextEncoder(tokenizer_file())
    whole = simhash([text, b"x y"], 3), toxicity._odds([text, b"x y"], parts), encoder.encode([text, b"x y"])
    assert b"".join(batches.stretches(text, 100)) == text and len(list(batches.stretches(text, 100))) > 100
    cut = lambda text, size=100: batches.stretches(text, size)
    monkeypatch.setattr(fingerprints, "BLOCK_BYTES", 100)
    for module in (fingerprints, toxicity, tokens):
        monkeypatch.setattr(module, "stretches", cut)
    assert (simhash([text, b"x y"], 3) == whole[0]).all()
    assert np.allclose(toxicity._odds([text, b"x y"], parts), whole[1])
    assert all((x == y).all() for x, y in zip(encoder.encode([text, b"x y"]), whole[2]))


def test_labels_merge_chains():
    labels = merge_labels(np.arange(7), np.array([5, 3, 1]), np.array([3, 1, 6]))
    assert labels.tolist() == [0, 1, 2, 1, 4, 1, 1]


def test_word_table_splits_like_bytes():
    texts = [t.encode() for t in TEXTS]
    table = Words(texts)
    data = table.bytes.tobytes()
    assert [data[a:b] for a, b in zip(table.starts, table.ends)] == [w for t in texts for w in t.split()]
    assert table.counts.tolist() == [len(t.split()) for t in texts]


def test_squeezed_numbers_come_back():
    values = np.array([0, 5, 5, 2**40, 2**64 - 1], np.uint64)
    for ascending in (False, True):
        assert repeats.unsqueeze(repeats.squeeze(values, ascending), ascending).tolist() == values.tolist()
        assert len(repeats.unsqueeze(repeats.squeeze(values[:0], ascending), ascending)) == 0


QUESTION = "A train leaves Paris at 5 km per hour and John waits for 12 minutes before John buys 3 apples at the market"


def test_reworded_slots_are_found_and_must_agree():
    index = leaks.Index([7, 8], [QUESTION.encode(), b"too short"])
    other = QUESTION.replace("Paris", "New York").replace("John", "Mary").replace("12", "40").replace("km", "miles")
    mixed = "so it was that Mary waits for 40 minutes before Peter buys 9 apples at the market"
    plain = "nothing of the kind is in this text, which is too short"
    found = index.search([x.encode() for x in (other, other.upper(), mixed, plain, "")])
    assert [[i for i, _ in x] for x in found] == [[7], [], [], [], []]
    literal = leaks.Index([1], [b"the cat sat on the mat and looked at the moon for a while"])
    assert literal.search([b"xx THE CAT sat, on the mat and looked at the moon for a while", b"the cat sat on the mat"]) == [[(1, 6 + 1)], []]


def found_items(items, texts):
    """The places in ``items`` of those that each text has."""
    found = leaks.Index(list(range(len(items))), [x.encode() for x in items]).search([x.encode() for x in texts])
    return [sorted(i for i, _ in x) for x in found]


def test_items_are_found_in_any_case_and_position():
    apples = "Tom has 12 apples and eats 5. How many apples are left?"
    copies = [QUESTION.lower(), QUESTION.upper(), f"Q) {apples}", f'He said "so" {apples}', apples.replace("Tom", "Anna").replace("12", "15")]
    assert found_items([QUESTION, apples], copies) == [[0], [0], [1], [1], [1]]


def test_slots_are_compared_in_each_place_alone():
    curie = "In which year did Marie Curie win the Nobel Prize for her work?"
    boxes = "A shop sells 3 boxes and 4 pens to each child who comes in before noon"
    texts = [f"In which year did Albert Einstein win the Nobel Prize? {curie}", boxes.replace("3", "5").replace("4", "5")]
    assert found_items([curie, boxes], texts) == [[0], [1]]


def test_short_items_and_items_full_of_numbers_are_found():
    items = ["What is 15 + 27 + 38 + 41?", "Tell me what you get from adding 15, 27, 38, 41 and 62", "What is 2+2?", "Days in 3 weeks are how many?"]
    texts = [f"Here: {items[0]}", items[1].replace("15", "16"), f"Q) {items[2].lower()} 4", f"12) {items[3]}", "so what is 2+2? or what is 15 + 27 + 38 + 42"]
    assert found_items([*items, ""], texts) == [[0], [1], [2], [3], []]


def test_stray_quotes_leave_no_markup():
    text = "Some text that is long enough to stay, really, it is."
    page = f"""<article><div class="x"">{text}</div><p title=it's>{text}</p><p data-x='a>b' y="c>d">{text}</p></article>"""
    assert main_text(page) == "\n\n".join([text] * 3)


def test_long_odd_inputs_take_time_in_proportion():
    begun = time.process_time()
    assert main_text("<p>x</p>" + "<a " * 300_000 + ">") == main_text("<p>x</p>")
    main_text("<p>x</p>" + "<a " * 300_000)
    rows = "".join(f"<tr><td>Row {i} with a few words {'more ' * (i % 9)}</td></tr>" for i in range(20_000))
    assert main_text(f"<table>{rows}</table>").count("Row") > 0
    assert time.process_time() - begun < 6
    item = b"In which year did Albert Einstein win the Nobel Prize for his work on the effect of light on metal plates?"
    index = leaks.Index([1], [item])
    halves = b"In which year did Albert Einstein win the Nobel Prize for her. Marie Curie work on the effect of light on metal plates? "
    took = []
    for n in (500, 4_000):
        begun = time.process_time()
        index.search([halves * n])
        took.append(time.process_time() - begun)
    assert took[1] < 24 * took[0]  # 8 times the text; with the square of it, it would be 64 times the time


def test_minimum_cut_equals_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(30):
        content = rng.normal(0, 2, 7).tolist()
        ties = [(int(a), int(b), float(s)) for a, b, s in zip(rng.integers(0, 7, 9), rng.integers(0, 7, 9), rng.random(9)) if a != b]
        cost = lambda y: sum(abs(c) for c, x in zip(content, y) if (c > 0) != x) + sum(s for a, b, s in ties if y[a] != y[b])
        best = min(cost([bool(n >> k & 1) for k in range(7)]) for n in range(128))
        assert cost(minimum_cut(content, ties)) == pytest.approx(best)


def test_article_without_what_surrounds_it():
    long = "Words enough to be the content of a page, with <a href='/x'>a link</a> &amp; more of them."
    page = f"""<head><title>T</title></head><body><header><h1>Site</h1></header><nav><li><a href=/>Home</a></nav>
        <div class="cookie-notice">We use cookies</div><div id=text><h2>A  title</h2><p>{long}<p>Short.<br>Line
        <script>var x = "</p>";</script><p>{long}</div><div class='comments'><p>{long}</p></div><footer>&copy; x"""
    clean = "Words enough to be the content of a page, with a link & more of them."
    assert main_text(page) == f"A title\n\n{clean}\n\nShort. Line\n\n{clean}"
    assert main_text("<p") == "<p" and main_text("<!-- x") == ""
    assert main_text("a word<script>x > y; z") == main_text("a word<!-- x > y; z") == main_text("a word<br><!-- z") == "a word"


@pytest.mark.parametrize("page", [
    "<body><form id=aspnetForm>{}</form>", "<body class='has-sidebar'>{}", "<body><article class='post comments-open'>{}</article>",
    "<body><div class='elementor-widget'>{}</div>", "<body><div class='cookies-set'>{}</div>",
])
def test_marks_around_the_whole_article_do_not_empty_it(page):
    text = "<p>" + "Words enough to be the content of a page, with more of them. " * 3
    html = page.format(f"<nav><a href=/>Home</a></nav>{text * 4}") + "<footer>All rights reserved by the owner of the site</footer>"
    assert main_text(html).count("Words") == 12 and "Home" not in main_text(html) and "rights" not in main_text(html)


def test_traversal_visits_the_cells_in_reach_without_the_whole_grid():
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(256, 16))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    codebooks = [rng.normal(size=(400, 8)) / 4 for _ in range(2)]
    tracemalloc.start()
    visitor, visited = embeddings.visited_cells(unit, codebooks, 0.2, 0.999)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    first, second = (embeddings.margins(x, c) ** 2 for x, c in zip(np.hsplit(unit, 2), codebooks))
    reach = 2 * 0.2**2 / 16 * np.log(400**2 / (4 * 0.001))
    expected = {(k, c) for k in range(256) for c in np.flatnonzero(first[k][:, None] + second[k] <= reach).tolist()}
    assert set(zip(visitor.tolist(), visited.tolist())) == expected and len(visitor) == len(expected)
    assert peak < 256 * 400**2 * 8 / 2


def test_mixture_finds_both_languages():
    chances = np.array([[0.7, 0.1, 0.1, 0.1], [0.1, 0.7, 0.1, 0.1], [0.1, 0.1, 0.7, 0.1]])
    shares = mixtures(np.array([[700, 100, 100, 100], [400, 400, 100, 100], [0, 0, 0, 0]]), chances)
    assert shares[0].round(2).tolist() == [1, 0, 0]
    assert shares[1].round(2).tolist() == [0.5, 0.5, 0]
    assert shares[2].sum() == pytest.approx(1, abs=1e-5)


def test_calibration_keeps_clean_texts_clean():
    rng = np.random.default_rng(1)
    toxic = np.repeat([0, 1], 500)
    for middle, size in ((0, 1), (300, 40), (-5, 0.01)):
        odds = middle + size * (rng.normal(0, 0.2, 1000) + 2 * toxic)
        slope, offset = toxicity.calibrate(odds, toxic, np.where(toxic == 1, 0.2, 1.8))
        assert ((slope * odds + offset > 0) == toxic).mean() > 0.99


def test_classifier_knows_new_spellings():
    # "grumble" stands in for an insult; the other words are filler made up for the test.
    rng = np.random.default_rng(5)
    filler = [f"word{i}" for i in range(300)]
    make = lambda bad: " ".join([*rng.choice(filler, 60), *[bad] * 2]).encode()
    texts = [make("grumble") for _ in range(150)] + [make("lovely") for _ in range(150)]
    parts = toxicity.train(toxicity.Bags.of([*map(toxicity.bag, texts)]), np.repeat([1, 0], 150), steps=150)
    odds = toxicity._odds([make("grumbles"), make("agrumble"), make("lovelier")], parts)
    assert odds[0] > 0 and odds[1] > 0 and odds[2] < 0


def test_tokenizer_folder_is_a_setting():
    assert tokenizer_file("x").startswith(os.environ["TOKENIZER_DIR"])
