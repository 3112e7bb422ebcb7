"""Each corpus operator on small rows, against a plain version, a round trip or the tokeniser's own library.

All texts, names and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from steward.llm.language import identify_languages, learn_samples
from steward.llm.mixing import mix_sources, share_out
from steward.llm.near_duplicates import group_near_duplicates
from steward.llm.personal_data import find_personal_data, find_spans
from steward.llm.quality import measure_quality
from steward.llm.queries import tokenizer_file
from steward.llm import repeated_lines
from steward.llm.repeated_lines import remove_repeated_lines
from steward.llm.repeated_passages import find_repeated_passages, remove_repeated_passages
from steward.llm.sentencepiece import decode_texts, encode_texts
from steward.llm.similar_vectors import group_similar_vectors
from steward.llm.token_counts import count_tokens, load_encoder, parts

rng = random.Random(3)
WORDS = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


LONG = prose(1, 3000)
TEXTS = [None, "", " \n\t ", "one", "one", "ONE two", LONG, LONG, LONG.replace(WORDS[0], "changed"), prose(2, 60) + "\n" + prose(3, 40),
         prose(4, 30) + "\n" + prose(2, 60), "日本語 ▁ text 🎈 x", "<|endoftext|> a  b ", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns named like those that operators add."""
    rows = [(i, t, None if i % 3 else "b", "clash", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_tokens int")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def words(text):
    return (text or "").encode().split()


def components(links, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_personal_data():
    text = "mail a.b@x.example.com card 4845168114407329 or 4845168114407328, call +1 (017) 555-7713, host 10.0.0.256 10.0.0.25"
    kinds = [(s["kind"], text[s["start"]:s["end"]]) for s in find_spans(text)]
    assert kinds == [("email", "a.b@x.example.com"), ("ip", "10.0.0.25"), ("card", "4845168114407329"), ("phone", "+1 (017) 555-7713")]
    assert [s["kind"] for s in find_spans("konto GB82 WEST 1234 5698 7654 32")] == ["iban"]
    assert not [s for s in find_spans("123-45-6789") if s["kind"] == "national_id"]
    assert [s["kind"] for s in find_spans("social security 123-45-6789")] == ["national_id"]
    assert find_spans("a" * 200_000 + "@" * 1000 + "1" * 200_000) == []


def test_account_numbers_end_before_the_next_word():
    german, british = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"  # the usual specimens, not real accounts
    for text, want in [(f"{german} BIC COBADEFFXXX", [german]), (f"{british} 2024 invoice", [british]), (f"{german} I paid", [german]),
                       (f"{british} {british} {german} A", [british, british, german]), (f"NR12 3456 7890 {british}", [british]),
                       (f"{german[:-1]}1 BIC", [])]:
        assert [text[s["start"]:s["end"]] for s in find_spans(text) if s["kind"] == "iban"] == want
    assert find_spans("AB12 " * 100_000) == []


def test_personal_data_on_odd_rows(docs, nothing):
    assert all(r.spans == [] for r in find_personal_data(docs).collect())
    assert find_personal_data(nothing).count() == 0


def test_languages(spark, nothing):
    alphabets = {"aa": "abcdefg ", "bb": "aeioumn ", None: "xyz "}
    rows = [(i, "".join(random.Random(i).choices(alphabets[lang], k=300)), lang) for i in range(90) for lang in [[*alphabets][i % 3]]]
    learned = learn_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert set(learned) == {"aa", "bb"}
    new = [(i, "".join(random.Random(1000 + i).choices(alphabets[lang], k=200)), lang) for i in range(40) for lang in [["aa", "bb"][i % 2]]]
    new += [(100, None, "und"), (101, "123 ###", "und"), (102, "", "und")]
    got = identify_languages(spark.createDataFrame(new, "doc_id long, text string, lang string"), learned, keep=["doc_id", "lang"])
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got.collect())
    assert identify_languages(nothing, learn_samples(nothing)).count() == 0


def test_languages_with_hardly_any_text_do_not_win(spark):
    rows = [(i, prose(i, 200), "mm") for i in range(60)]
    rows += [(100, "", "aa"), (101, "abc", "bb"), (102, "12 34", "cc")] + [(200 + i, None if i % 50 else "ωψχ φυτ " * 20, "dd") for i in range(1000)]
    learned = learn_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert set(learned) == {"bb", "dd", "mm"}
    assert len(learned["dd"].split("\n")) >= 15  # of 20 documents with text
    new = [(i, prose(500 + i, n), "mm") for i, n in enumerate([1, 2, 3, 50, 400])] + [(10, "φυτ ωψχ", "dd")]
    for samples in (learned, {**learned, "aa": "", "ab": "a b"}):
        got = identify_languages(spark.createDataFrame(new, "doc_id long, text string, lang string"), samples, keep=["doc_id", "lang"])
        assert all(r.lang_pred == r.lang for r in got.collect())


def test_pieces_round_trip(docs):
    model = tokenizer_file("piece_bpe_32k.model")
    got = {r.doc_id: r for r in decode_texts(encode_texts(docs, model), model).collect()}
    assert {i: r.text for i, r in got.items()} == dict(enumerate(TEXTS))
    assert got[0].token_ids is None and got[1].token_ids == []


def test_quality(docs):
    got = {r.doc_id: r for r in measure_quality(docs, tokenizer_file("piece_bpe_32k.model")).collect()}
    for i, text in enumerate(TEXTS):
        ws = words(text)
        runs = Counter(tuple(ws[k:k + 8]) for k in range(len(ws) - 7))
        repeated = {k + j for k in range(len(ws) - 7) if runs[tuple(ws[k:k + 8])] > 1 for j in range(8)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(ws), len(repeated))
        assert got[i].word_chars == sum(len(w.decode()) for w in ws)
        assert got[i].base_failed == (len(ws) < 20)
    assert got[6].kept and not got[13].kept


def test_quality_keeps_clean_text_of_finely_cut_languages(spark):
    clean = [  # Greek, Vietnamese, Yoruba
        "Το πρωί η γυναίκα πήγε στην αγορά και αγόρασε ψωμί, τυρί και ελιές για το σπίτι. Μετά κάθισε με τους φίλους της δίπλα στη θάλασσα.",
        "Sáng nay trời mưa nên tôi ở nhà đọc sách và nấu cơm cho cả gia đình. Buổi chiều các con tôi đi học về, chúng tôi cùng nhau ăn tối.",
        "Ní àárọ̀ ọjọ́ kan, obìnrin náà lọ sí ọjà láti ra iṣu, ẹja àti ata fún oúnjẹ alẹ́. Lẹ́yìn náà ó padà sí ilé, ó sì sè oúnjẹ fún àwọn ọmọ rẹ̀."]
    junk = [" ".join("".join(random.Random(i).choices(letters, k=30)) for i in range(40)) for letters in ("0123456789abcdef", "".join(map(chr, range(33, 127))))]
    rows = spark.createDataFrame(list(enumerate(clean + junk)), "doc_id long, text string")
    got = {r.doc_id: r.kept for r in measure_quality(rows, tokenizer_file("piece_bpe_32k.model")).collect()}
    assert [got[i] for i in range(5)] == [True] * 3 + [False] * 2


def test_token_counts_equal_the_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    file = tokenizer_file("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(file)
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, file).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(TEXTS)}
    with open(file, encoding="utf-8") as f:
        encoder = load_encoder(f.read())
    assert "".join(parts(LONG, 100)) == LONG
    assert sum(len(encoder.encode_ordinary(p)) for p in parts(LONG, 100)) == len(encoder.encode_ordinary(LONG))


def test_near_duplicates(docs, nothing):
    sets = {}
    for i, t in enumerate(TEXTS):
        ws = [w.lower() for w in words(t)]
        sets[i] = {tuple(ws[k:k + 3]) for k in range(len(ws) - 2)} or ({tuple(ws)} if ws else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = components(links, sets)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_near_duplicates(docs, 3, 85).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}
    assert group_near_duplicates(nothing).count() == 0


def test_repeated_lines_keep_columns_of_any_name(docs):
    named = docs.select("doc_id", "text", *[docs.lang.alias(c) for c in ("repeated", "repeated_in", "lines", "n_removed", "a.b")])
    got = remove_repeated_lines(named)
    assert got.columns == [*named.columns, "n_lines"]
    rows = {r.doc_id: r for r in got.collect()}
    assert all(r.repeated == r.repeated_in == r.lines == r["a.b"] == "clash" for r in rows.values())
    assert (rows[4].text, rows[4].n_removed, rows[3].n_removed) == ("", 1, 0)


def test_repeated_lines(docs):
    got = {r.doc_id: r for r in remove_repeated_lines(docs).collect()}
    assert got[0].text is None and got[0].n_lines == 0
    assert (got[3].text, got[4].text, got[4].n_removed, got[5].text) == ("one", "", 1, "ONE two")
    assert (got[7].text, got[7].n_removed, got[8].n_removed) == ("", 1, 1)
    assert got[10].text == TEXTS[10].split("\n")[0]


def test_repeated_lines_of_few_words(spark):
    rows = [(0, "Read more\n\n日本語の長い一行です。\na b c d"), (1, "read  more\n\n日本語の長い一行です。\na b c d e"), (2, "read\na b c x")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: rows[0][1], 1: "", 2: rows[2][1]}


def test_lines_without_words_are_left_out_before_words_are_hashed(spark):
    docs = spark.createDataFrame([(0, "a b\n\n \t\nA"), (1, None), (2, "")], "doc_id long, text string")
    got = repeated_lines._lines(docs).selectExpr("doc_id", "line", "size(words)").collect()
    assert sorted(map(tuple, got)) == [(0, 0, 2), (0, 3, 1)]


def test_repeated_passages_hash_strings_once(docs):
    plan = find_repeated_passages(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_repeated_passages(docs):
    raw = [(t or "").encode() for t in TEXTS]
    seen = Counter(r[k:k + 200] for r in raw for k in range(len(r) - 199))
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for i, r in enumerate(raw):
        gone = bytearray(len(r))
        for k in range(len(r) - 199):
            if seen[r[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        assert bytes(got[i].kept) == bytes(b for b, g in zip(r, gone) if not g)
        assert got[i].n_spans == sum(1 for part in bytes(gone).split(b"\0") if part)


def test_similar_vectors(spark):
    base = [[random.Random(i).gauss(0, 1) for _ in range(6)] for i in range(40)]
    rows = [(i, v, i % 2) for i, v in enumerate(base)]
    rows += [(100 + i, [x + 0.05 for x in v], i % 2) for i, v in enumerate(base)] + [(200, base[0], 0), (201, base[0], None)]
    rows += [(300, None, 0), (301, [0.0] * 6, 0), (302, [1.0, None] * 3, 0), (303, [float("nan")] * 6, 0), (304, [1.0] * 3, 0)]
    got = {r.vec_id: (r.n_links, r.component_id)
           for r in group_similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(x * x for x in b)) ** 0.5

    usable = [r for r in rows if r[0] < 300 and r[2] is not None]
    links = [(a[0], b[0]) for a in usable for b in usable if a[0] < b[0] and a[2] == b[2] and cosine(a[1], b[1]) >= 0.93]
    count, want = Counter(x for pair in links for x in pair), components(links, [r[0] for r in rows])
    assert got == {i: (count[i], want[i]) for i in want}


def test_source_mix(docs, nothing, spark):
    assert share_out({"a": 10, "b": 100, None: 90}, (5, 2, 1), 3) == {"a": 30.0, "b": pytest.approx(340 / 3), None: pytest.approx(170 / 3)}
    rows = [(i, prose(i, 5 + i % 20), "abc"[min(i % 7, 2)]) for i in range(1500)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, target = Counter(), {}
    for r in got:
        source = rows[r.doc_id][2]
        taken[source] += r.size * r.copies
        target[source] = r.target
        assert 0 <= r.copies <= 3 and r.size == len(rows[r.doc_id][1].split())
    assert all(abs(taken[s] - target[s]) <= 25 for s in target)
    assert mix_sources(docs).count() == len(TEXTS) and mix_sources(nothing).count() == 0


def test_tokenizer_files_are_where_the_environment_says():
    assert tokenizer_file("a.json") == os.path.join(os.environ["TOKENIZER_DIR"], "a.json")


def test_repeated_lines_of_common_words_equal_brute_force(spark):
    rng, lines = random.Random(5), []
    for i in range(700):  # lines invented for the test: few words, so that chance makes many parts equal
        line = rng.sample(range(40), rng.randint(4, 24)) if i % 3 or not lines else [*rng.choice(lines)[1:], rng.randrange(40)]
        lines.append(line)
    sets = [set(line) for line in lines]
    want = {i for i, a in enumerate(sets) if any(100 * len(a & b) >= 80 * len(a | b) for b in sets[:i])}
    rows = [(i, " ".join(f"w{w}" for w in line)) for i, line in enumerate(lines)]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed = 1").select("doc_id").collect()
    assert {r.doc_id for r in got} == want and 100 < len(want) < 600


def test_line_search_leaves_no_shuffled_rows_on_disk(spark):
    rng, cleanup = random.Random(7), "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    rows = [(i, " ".join(f"w{w}" for w in rng.sample(range(3000), 30))) for i in range(300)]  # invented for the test
    docs, before = spark.createDataFrame(rows, "doc_id long, text string"), spark.conf.get(cleanup)
    tracker = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    first = spark.sparkContext._jsc.sc().newShuffleId()
    repeated_lines.find_repeated_lines(docs)
    last = spark.sparkContext._jsc.sc().newShuffleId()
    assert last > first + 5 and not [i for i in range(first, last) if tracker.containsShuffle(i)]
    assert spark.conf.get(cleanup) == before


def test_lines_that_share_words_by_chance_seldom_share_a_part(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(f"w{w}" for w in rng.sample(range(3000), 60))) for i in range(1000)]  # invented: each word is in about 20 lines
    parts = repeated_lines._parts(spark.createDataFrame(rows, "doc_id long, text string"), 80)
    few = parts.groupBy("key").count().where(f"count <= {repeated_lines.CROWD}").selectExpr("sum(count * (count - 1) / 2)").first()[0]
    assert few < 10 * len(rows)  # a single word each would give about 10 for every word compared
