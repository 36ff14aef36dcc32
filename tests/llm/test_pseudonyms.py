"""Pseudonyms keep formats and links. All personal data here is made up for the test."""

import re
from datetime import date

from pyspark.sql import functions as F

from orewatch.llm.pseudonyms import permute, replace_personal_data

TEXT = ("Call +1 (017) 555-7713 or +1 (017) 555-7713. Card 4845 1684 0711 4433 or 4111111111111111, born 1984-02-29, "
        "from 97.51.17.173, mail und.34@mail7.example.org; wrong: 4111111111111112, 1999-02-30, 300.1.1.1, order 123456")


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_permutation_has_no_collisions(spark):
    pairs = spark.range(12 * 35).select((F.col("id") % 12).alias("a"), F.floor(F.col("id") / 12).alias("b"))
    a, b = permute(F.col("a"), F.col("b"), F.lit(12), F.lit(35), "key")
    got = {tuple(r) for r in pairs.select(a, b).collect()}
    assert got == {(i, j) for i in range(12) for j in range(35)}


def test_values_keep_format_and_links(spark):
    rows = [(1, TEXT, "x"), (2, "again 4111111111111111 and 1984-02-29", "y"), (3, None, "z"), (4, "", "z"), (4, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, replaced string").drop("replaced")
    got = {r.doc_id: r for r in replace_personal_data(docs, "key").collect()}
    text = got[1].text
    assert got[3].text is None and got[4].text == "" and sum(got[3].replaced) == 0
    phones = re.findall(r"\+1 \(\d{3}\) \d{3}-\d{4}", text)
    assert len(phones) == 2 and phones[0] == phones[1] != "+1 (017) 555-7713"
    cards = re.findall(r"\b\d{16}\b", text)
    assert luhn(cards[0]) and cards[0] != "4111111111111111" and cards[1] == "4111111111111112"
    born = re.search(r"born (\S+),", text)[1]
    assert date.fromisoformat(born) and born != "1984-02-29" and "1999-02-30" in text
    assert got[2].text == f"again {cards[0]} and {born}"
    address = re.search(r"from (\S+),", text)[1]
    assert all(int(p) < 256 for p in address.split(".")) and address != "97.51.17.173"
    assert "und.34" not in text and "300.1.1.1" in text and text.endswith("order 123456")
    other = replace_personal_data(docs, "other key").where("doc_id = 2").first().text
    assert other != got[2].text


def test_neighbouring_values_stay_apart_and_linked(spark):
    phone, ip, card = "+1 (826) 555-4081", "190.137.223.204", "4111111111111111"
    texts = [phone, ip, card, "2020-05-01", "2020-06-01", f"{phone} {ip} {card} {card} 2020-05-01 2020-06-01 +1 826 555 4081 12",
             "a" * 300_000, f"key = {'ab' * 10}4111111111111111"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, _found string")
    rows = replace_personal_data(docs, "key").orderBy("doc_id").collect()
    new = [r.text for r in rows]
    spaced = "+" + " ".join(re.findall(r"\d+", new[0]))  # the first number in the last one's layout
    assert new[5] == " ".join([new[0], new[1], new[2], new[2], new[3], new[4], spaced, "12"])
    assert rows[5].replaced.asDict() == {"email": 0, "ip": 1, "date": 2, "card": 2, "phone": 2}
    assert new[6:] == texts[6:] and {r._found for r in rows} == {"kept"}


def test_cards_next_to_other_numbers(spark):
    spaced, solid = "4111 1111 1111 1111", "4111111111111111"
    texts = [solid, f"{spaced} 12/26", f"{solid} 123", f"{spaced} 123", f"12 {spaced}", f"7 {solid} 12/26", f"{solid} 190.137.223.204",
             f"{spaced} {solid} 12", "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16 17", "1" * 100_000]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = replace_personal_data(docs, "key").orderBy("doc_id").collect()
    new = rows[0].text
    groups = " ".join(re.findall("....", new))
    assert new != solid and luhn(new)
    assert [r.text for r in rows[1:6]] == [f"{groups} 12/26", f"{new} 123", f"{groups} 123", f"12 {groups}", f"7 {new} 12/26"]
    assert rows[6].text.startswith(f"{new} ") and not rows[6].text.endswith("190.137.223.204")
    assert rows[7].text == f"{groups} {new} 12" and [r.text for r in rows[8:]] == texts[8:]
    assert [r.replaced.card for r in rows] == [1] * 7 + [2, 0, 0]


def test_layouts_of_a_phone_number_map_alike(spark):
    alike = [["+1 415 555 0132", "+14155550132", "(415) 555-0132", "415-555-0132", "415.555.0132"],
             ["+49 151 2345 678", "+491512345678", "+49 (0)151 2345678", "(0151) 2345678"]]
    left = ["4155550132", "200 300 4000", "1.415.555.0132.7", "415-555-01324"]
    card = "4111111111111111 415-555-0132 4111111111111111"
    texts = [*alike[0], *alike[1], *left, card]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    rows = replace_personal_data(docs, "key").orderBy("doc_id").collect()
    for numbers, found, size in ((alike[0], rows[:5], 10), (alike[1], rows[5:9], 10)):
        assert len({re.sub(r"\D", "", r.text)[-size:] for r in found}) == 1
        assert all(r.text != n and re.sub(r"\d", "0", r.text) == re.sub(r"\d", "0", n) for r, n in zip(found, numbers))
    assert [r.text for r in rows[9:13]] == left
    assert rows[13].replaced.card == 2 and rows[13].text.split()[1] == rows[3].text


def test_only_numbers_of_card_networks_are_cards(spark):
    def completed(payload):
        return next(payload + d for d in "0123456789" if luhn(payload + d))
    cards = [completed(p) for p in ["411111111111", "510510510510510", "222300004841001", "37144963539843", "3056930902590", "601111111111111",
                                    "353011133330000", "620000000000000"]]
    # Made-up numbers with a right check digit: times in milliseconds, order numbers, and a network's digits at a wrong length.
    others = [completed(str(t)) for t in range(176800000000, 176800000040)] + [completed("900000000012345"), completed("41111111111111")]
    docs = spark.createDataFrame([(i, f"no {n} there") for i, n in enumerate(cards + others)], "doc_id long, text string")
    new = [r.text.split()[1] for r in replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    assert new[len(cards):] == others
    for card, other in zip(cards, new):
        assert other != card and other[:4] == card[:4] and len(other) == len(card) and luhn(other)
