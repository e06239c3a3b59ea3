"""Operators on documents against plain Python, with null, empty, repeated and very odd texts."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter

import pytest

from tessera.llm import byte_bpe, copies, language, packing, pii, quality, repeats, rules

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_texts():
    """Texts invented for the tests: shared passages, copies with small changes, and extremes."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randrange(1, 8)))
    passage = [" ".join(word() for _ in range(120)) for _ in range(3)]
    texts = [" ".join(word() for _ in range(rng.randrange(1, 90))) + " " + rng.choice(passage)[: rng.randrange(0, 600)] for _ in range(60)]
    texts += [t.replace(t.split()[3], "changed", 1) for t in texts if len(t.split()) > 60][:15] + texts[:5]
    return texts + [None, "", " ", "\n\n", "a", "x" * 3000, "ab" * 700, "a b " * 400, "<|endoftext|> it's  \t\n日本 😀", "one two three four"]


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, ["en", None, "de"][i % 3], "src0", len(t or "")) for i, t in enumerate(texts)], SCHEMA)


def test_byte_bpe_equals_tiktoken_and_decodes(docs, texts):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    clashing = docs.withColumnRenamed("lang", "token_ids").withColumnRenamed("source", "decoded")
    for row in byte_bpe.decode(byte_bpe.encode(clashing, ranks), ranks).collect():
        text = texts[row.doc_id] or ""
        assert list(row.token_ids) == known.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text


def test_packing_places_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(docs).collect()
    ends, sequences = Counter(), {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        piece = ids[r.start : r.start + r.length]
        assert ends[r.doc_id] == r.start and r.doc_tokens == len(ids)
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in piece))
        ends[r.doc_id] += r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(ends[i] for i in range(len(texts)))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048


def brute_repeats(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        spans = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        out.append((sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest()))
    return out


@pytest.mark.parametrize("large", [repeats.LARGE, 2])
def test_repeated_passages_equal_brute_force(docs, texts, large, monkeypatch):
    monkeypatch.setattr(repeats, "LARGE", large)
    want = brute_repeats(texts)
    for r in repeats.remove_repeats(docs).collect():
        assert (sum(s.end - s.start for s in r.removed), len(r.removed), hashlib.sha256(r.left).hexdigest()) == want[r.doc_id], r.doc_id
    assert repeats.without_repeats(docs).columns == docs.columns


def test_near_duplicates_equal_brute_force(docs, texts):
    bags = {}
    for i, text in enumerate(texts):
        if words := (text or "").split():
            bags[i] = Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4)))
    root = list(range(len(texts)))
    for a in bags:
        for b in bags:
            both = (bags[a] & bags[b]).total()
            if a < b and both >= 0.8 * (bags[a].total() + bags[b].total() - both):
                x, y = sorted((root[a], root[b]))
                root = [x if r == y else r for r in root]
    found = copies.near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in found} == dict(enumerate(root))
    assert {r.doc_id for r in copies.without_near_duplicates(docs).collect()} == set(root)


def test_scores_leave_out_the_own_text(docs, texts):
    counts = [(Counter(), Counter()) for _ in texts]
    padded = [b"\n" * 4 + (t or "").encode() for t in texts]
    for (grams, contexts), data in zip(counts, padded, strict=True):
        for i in range(4, len(data)):
            for k in range(1, 6):
                grams[data[i - k + 1 : i + 1]] += 1
                contexts[k, data[i - k + 1 : i]] += 1
    all_grams, all_contexts = (sum(c, Counter()) for c in zip(*counts, strict=True))
    for r in language.score(docs, 10_000).collect():
        (grams, contexts), data, want = counts[r.doc_id], padded[r.doc_id], 0.0
        for i in range(4, len(data)):
            for k in range(5, 0, -1):
                gram = data[i - k + 1 : i + 1]
                others = all_grams[gram] - grams[gram]
                if others or k == 1:
                    want += math.log(max(others, 0.5) / max(all_contexts[k, gram[:-1]] - contexts[k, gram[:-1]], 1)) + (5 - k) * math.log(0.4)
                    break
        assert r.log_score == pytest.approx(want, abs=1e-6)


def test_rule_counts_equal_brute_force(docs, texts):
    for r in rules.judge(docs).collect():
        text = texts[r.doc_id] or ""
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


@pytest.mark.parametrize("bad", [5, 40])
def test_junk_among_clean_texts_is_an_outlier(spark, bad):
    # all texts are invented for the test
    rng = random.Random(1)
    clean = [" ".join(rng.choice(["the", "of", "house", "river", "and", "stone", "walks", "under"]) + str(rng.randrange(50)) for _ in range(200)) for _ in range(60)]
    junk = [" ".join(w + "###" for w in t.split()) for t in clean[:bad]]
    rows = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(clean + junk)], "doc_id long, text string, lang string, source string")
    assert {r.doc_id for r in rules.judge(rows).where("NOT kept").collect()} == set(range(60, 60 + bad))


def test_pseudonyms_keep_format_and_links(spark):
    # numbers and addresses invented for the test
    card, other = "4539578763621486", "4539578763621487"
    text = f"{card} {other} a.b@mail.example.com 2024-02-29 +1 (017) 555-7713 10.20.30.40 31.12.1999 2024-13-45"
    rows = spark.createDataFrame([(1, text), (2, f"again {card}"), (3, None), (4, "no data é")], "doc_id long, text string")
    out = {r.doc_id: r.text for r in pii.pseudonymize(rows, "key").collect()}
    new = out[1].split(" ")
    digits = [int(c) for c in reversed(new[0])]
    assert new[0] != card and len(new[0]) == 16 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert new[1] == other and new[-1] == "2024-13-45"
    assert out[2] == f"again {new[0]}" and out[3] is None and out[4] == "no data é"
    assert "a.b@mail" not in out[1] and "2024-02-29" not in out[1] and "555-7713" not in out[1] and "10.20.30.40" not in out[1]


def test_neighbouring_numbers_are_replaced_whole(spark):
    # card, phone and other numbers invented for the test
    cards = ["4539578763621486", "4539 5787 6362 1486", "4539-5787-6362-1486", "378282246310005", "3782 822463 10005"]
    phones = ["+1 (017) 555-7713", "+33 1 23 45 67 89", "+49 30 1234-5678"]
    others = ["a.b@mail.example.com", "12ab@mail.example.com", "2024-02-29", "31.12.1999", "10.20.30.40", "0123456789abcdef01234567"]
    plain = ["12/27", "5", "10:30", "word"]
    values = cards + phones + others + plain
    alone = {r.text: r.new for r in pii.pseudonymize(spark.createDataFrame([(v, v) for v in values], "text string, new string"), "key", "new").collect()}
    assert all((alone[v] == v) == (v in plain) for v in values)
    pairs = [(a, b) for a in values for b in values if not (a == phones[2] and b == "5")]
    made = [(f"{a} {b}", f"{alone[a]} {alone[b]}") for a, b in pairs] + [(f"{c} 123", f"{alone[c]} 123") for c in cards] + [(f"{phones[0]} 999", f"{alone[phones[0]]} 999")]
    wrong = [(r.text, r.want, r.new) for r in pii.pseudonymize(spark.createDataFrame([(t, w, t) for t, w in made], "text string, want string, new string"), "key", "new").collect() if r.new != r.want]
    assert not wrong


def test_ordinary_numbers_stay(spark):
    # numbers invented for the test, among them runs of groups whose check digit is right by chance
    texts = ["Years " + " ".join(str(y) for y in range(1900, 2030)), "Scores " + " ".join(str(i * 37 % 1000) for i in range(400)), " ".join(f"{i:03d}-{i * 7:05d}-{i * 11:05d}" for i in range(300))]
    texts += [" ".join(f"9{i:015d}" for i in range(200)), "4539 5787-6362 1486"]
    rows = spark.createDataFrame([(t, t) for t in texts], "text string, old string")
    assert [r.old for r in pii.pseudonymize(rows, "key").where("text <> old").collect()] == []


def test_the_key_comes_from_the_session(spark):
    rows = spark.createDataFrame([("4539578763621486", 0)], "text string, n_chars long")
    made = lambda: pii.pseudonymized(rows).first().text
    first = made()
    assert first == made() != "4539578763621486"
    spark.conf.set(pii.KEY, "another")
    assert made() != first
    spark.conf.unset(pii.KEY)


def test_pseudonyms_of_dates_are_a_permutation(spark):
    days = spark.range(73049).selectExpr("date_format(date_add(DATE'1900-01-01', CAST(id AS INT)), 'yyyy-MM-dd') AS d")
    moved = days.select(pii.new_date(days["d"], "yyyy-MM-dd", "key").alias("d"))
    assert moved.distinct().count() == 73049 and moved.exceptAll(days).count() == 0


def test_quality_on_held_out_labels(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    out = quality.classify(spark.read.parquet(f"{folder}/documents.parquet"), labels.where("doc_id % 2 = 0"))
    held_out = out.join(labels.where("doc_id % 2 = 1"), "doc_id")
    assert held_out.where("kept = (quality = 1)").count() > 0.98 * held_out.count()


def test_quality_without_labels_keeps_everything(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.good_documents(docs, none).count() == docs.count()


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    ranks = {bytes([i]): i for i in range(256)}
    results = [byte_bpe.encode(none, ranks), packing.pack_documents(none), repeats.remove_repeats(none), copies.near_duplicates(none), language.score(none), rules.judge(none), pii.pseudonymize(none, "k"), quality.classify(none, labels)]
    assert [r.count() for r in results] == [0] * len(results)
