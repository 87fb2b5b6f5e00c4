import random

import pytest
from pyspark.sql import functions as F

from bonusgrid.llm.decontamination import BenchmarkIndex, benchmark_matches
from bonusgrid.llm.common import plain_words
from bonusgrid.llm.license_scan import NoticeIndex, align, license_notices
from bonusgrid.llm.license_texts import NOTICES


@pytest.fixture(scope="module")
def made_up():
    """Made-up questions and answers, and filler text with the same frequent words."""
    draw = random.Random(2)
    frequent, rare = ["the", "of", "and", "to"], [f"term{i}" for i in range(400)]
    sentence = lambda n: " ".join(draw.choice(frequent if draw.random() < 0.4 else rare) for _ in range(n))
    return [(i, sentence(draw.randint(8, 120)), sentence(6) if i % 2 else None) for i in range(60)], sentence


def test_bounds_lose_no_candidate(made_up):
    items, sentence = made_up
    index = BenchmarkIndex.build(items, 0.6)
    for item_id, question, answer in items[:30]:
        text = plain_words(f"{sentence(90)} {question} {answer or ''} {sentence(70)}".encode())
        found = index.candidates(text)
        best = {}
        for start in range(0, max(len(text) - 64, 1), 64):  # every passage against every part
            query = {index.terms[w] for w in text[start:start + 128] if w in index.terms}
            scores = {}
            for t in query:
                for part, impact in zip(*index.postings[t]):
                    scores[part] = scores.get(part, 0) + impact
            for part, score in scores.items():
                if score >= 0.6:
                    key = index.part_items[part]
                    best[key] = max(best.get(key, 0), score)
        assert {k: round(s, 6) for k, (s, _) in found.items()} == {k: round(s, 6) for k, s in best.items()}
        assert item_id in {index.items[k][0] for k in found}


def test_leaks_need_question_and_answer(spark, documents, odd_rows, made_up):
    items, sentence = made_up
    table = spark.createDataFrame(items + [(900, None, None), (901, "", "")], "item_id long, question string, answer string")
    found = benchmark_matches(table)
    rows = [(100, f"{sentence(300)}. {items[1][1].upper()}! {items[1][2]}"), (101, items[1][1]), (102, items[2][1]),
            (103, sentence(500)), (104, f"{items[4][1]}\n{items[6][1]}")]
    got = {r.doc_id: sorted(m.item_id for m in r.found) for r in documents(odd_rows + rows).select(
        "doc_id", found(F.col("text")).alias("found")).collect()}
    assert [got[i] for i in range(100, 105)] == [[1], [], [2], [], [4, 6]]
    assert all(not got[i] for i, _ in odd_rows)
    empty = benchmark_matches(table.where("item_id < 0"))
    assert documents(rows).where(F.size(empty(F.col("text"))) > 0).count() == 0


def test_alignment_tolerates_small_changes():
    template = list(range(20))
    assert align(template, [-1] * 8 + template) == (20, 8, 27)
    changed = template[:5] + [-1] + template[6:12] + [-1, -1] + template[12:]
    assert align(template, [-1] * 8 + changed)[0] == 19
    assert align(template, [-1] * 30)[0] == 0


def test_licence_notices(spark, documents, odd_rows):
    header = next(text for _, text in NOTICES if "you may not use" in text)
    rows = [(100, "intro words. licensed UNDER the Apache License; version 2.0. more"), (101, f"été {header} end"),
            (102, header.replace("limitations", "limits").replace("specific ", "")), (103, "the license of the software"),
            (104, "Released under the MIT License.\nReleased under the MIT License.")]
    found = {r.doc_id: r.found for r in documents(odd_rows + rows).select(
        "doc_id", license_notices(spark, NOTICES)(F.col("text")).alias("found")).collect()}
    names = {i: [m.license for m in found[i]] for i in range(100, 105)}
    assert names == {100: ["Apache-2.0"], 101: ["Apache-2.0"], 102: ["Apache-2.0"], 103: [], 104: ["MIT", "MIT"]}
    assert rows[0][1][found[100][0].start: found[100][0].end] == "licensed UNDER the Apache License; version 2.0"
    assert found[101][0].coverage == 1 and found[101][0].start == 4 and 0.9 < found[102][0].coverage < 1
    assert all(not found[i] for i, _ in odd_rows)


def test_neighbouring_licences_are_told_apart():
    index = NoticeIndex(NOTICES)
    statements = {
        "This project is licensed under the terms of the BSD license": "LicenseRef-BSD",
        "This project is licensed under the terms of the MIT license": "MIT",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "This work is licensed under the GNU General Public License, version 3 or later": "GPL-3.0-or-later",
        "Licensed under the GNU Lesser General Public License, version 2.1": "LGPL-2.1-only",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
    }
    assert {s: [m[0] for m in index.find(f"made up. {s}. more".encode(), 0.8)] for s in statements} == {
        s: [name] for s, name in statements.items()}


def test_full_licence_texts():
    index = NoticeIndex(NOTICES)
    for name, text in NOTICES[-13:]:
        lines = text.replace("[[", "").replace("]]", "").split("\n")
        lines.insert(len(lines) // 2, "an inserted remark " * 10)
        found = index.find(("some words before " * 50 + "\n".join(lines)).encode(), 0.8)
        assert [m[0] for m in found] == [name] and found[0][1] > 0.95


def test_copy_after_a_reordered_passage(made_up):
    items, sentence = made_up
    index = BenchmarkIndex.build(items, 0.6)
    words = items[2][1].split()
    text = f"{' '.join(reversed(words))} {'filler ' * 600} {items[2][1]}"
    assert [m[0] for m in index.matches(text.encode(), 0.8)] == [2]
    assert not index.matches(" ".join(reversed(words)).encode(), 0.8)


def test_short_questions_and_answers():
    question = "Which city on the river Seine is the capital of France"
    index = BenchmarkIndex.build([(1, question, "Paris"), (2, "Boiling point of water", None)], 0.6)
    found = lambda text: [m[0] for m in index.matches(text.encode(), 0.8)]
    assert found(f"Quiz. {question}? It is Paris, of course.") == [1] and found(f"Quiz. {question}? It is Rome.") == []
    assert found("What is the boiling point of water at sea level?") == [2] and found("water of point boiling") == []
