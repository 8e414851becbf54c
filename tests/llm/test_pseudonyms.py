import datetime as dt
import re

import pytest

from lakeshore.llm.pseudonyms import pseudonym_key, pseudonymize, pseudonymized_documents
from tests.conftest import sf_dir
from tests.llm.helpers import documents, sample

# All personal data here is invented for the tests.
CARDS = ["4111111111111111", "5500 0000 0000 0004", "3400-0000-0000-009"]


def replaced(spark, texts, key="secret"):
    rows = pseudonymize(documents(spark, texts), key).orderBy("doc_id").collect()
    return [r.text for r in rows]


def luhn(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


@pytest.mark.parametrize("value, layout", [
    ("anna.b_7@mail.example.com", r"[a-z]{4}\.[a-z]_\d@mail\.example\.com"),
    ("192.168.10.77", r"(\d{1,3}\.){3}\d{1,3}"),
    ("+1 (614) 555-8001", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
    ("078-05-1120", r"\d{3}-\d{2}-\d{4}"),
    ("1987-02-28", r"(19|20)\d\d-\d\d-\d\d"),
    ("28.02.1987", r"\d\d\.\d\d\.(19|20)\d\d"),
    ("04dbebab91ab85687d33eeaaf9ac699e1188f962", r"[0-9a-f]{40}"),
])
def test_values_keep_their_format(spark, value, layout):
    first, again, other_key = (*replaced(spark, [f"see {value}, ok", f"({value})"]),
                               replaced(spark, [value], "other")[0])
    new = first.removeprefix("see ").removesuffix(", ok")
    assert re.fullmatch(layout, new) and new != value
    assert again == f"({new})"
    assert other_key != new


def test_cards_stay_valid_and_other_numbers_stay(spark):
    out = replaced(spark, CARDS + ["4111111111111112", "version 3.14 of 2004", "1999-02-31",
                                   "300.1.2.3"])
    for old, new in zip(CARDS, out):
        assert luhn(new) and new != old and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", old)
    assert out[3:] == ["4111111111111112", "version 3.14 of 2004", "1999-02-31", "300.1.2.3"]


def test_different_values_stay_different(spark):
    start = dt.date(1900, 1, 1)
    days = [str(start + dt.timedelta(n)) for n in range(0, 73049, 37)]
    numbers = [f"+1 (614) 555-{n:04d}" for n in range(0, 10000, 7)]
    for values in (days, numbers):
        out = replaced(spark, values)
        assert len(set(out)) == len(values)
    assert all(dt.date.fromisoformat(d) for d in replaced(spark, days))


def test_odd_rows_and_columns(spark):
    long = "word " * 200_000 + "a@b.example " * 3
    docs = documents(spark, [None, "", "@", "a@b.example", "a@b.example", (None, long)])
    docs = docs.withColumn("value", docs["lang"]).withColumn("a", docs["lang"])
    out = pseudonymize(docs, "k")
    assert out.columns == docs.columns
    texts = [r.text for r in out.collect()]
    assert texts[:3] == [None, "", "@"] and texts[3] == texts[4]
    assert texts[5] == "word " * 200_000 + f"{texts[3]} " * 3
    assert pseudonymize(docs.limit(0), "k").count() == 0


def test_all_documents_keep_their_rest(spark):
    old = {r.doc_id: r.text for r in sample(spark).collect()}
    mask = re.compile(r"[0-9a-fA-F]{40}|[\w.]*@|\d[\d.]*")
    for r in pseudonymized_documents(spark, sf_dir("sf0.01")).collect():
        assert mask.sub("", r.text) == mask.sub("", old[r.doc_id])


def test_plan_has_no_python(spark):
    plan = pseudonymize(documents(spark, ["x"]), "k")._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_cards_next_to_other_numbers(spark):
    card = "4111 1111 1111 1111"
    new = replaced(spark, [card])[0]
    layouts = ["{} 12/27", "{} 123", "order 12345 {}", "77 {} 123 9", "{} 2027-12", "{} {} 12",
               "1234 {}", "{} 3.50", "(" + "10 " * 20_000 + "{})"]
    out = replaced(spark, [text.replace("{}", card) for text in layouts])
    assert out == [text.replace("{}", new) for text in layouts]
    day, phone = replaced(spark, ["1987-02-28", "614-555-8001"])
    assert replaced(spark, [f"{card} 1987-02-28", f"614-555-8001 {card}", f"{card} 614-555-8001"]) == [
        f"{new} {day}", f"{phone} {new}", f"{new} {phone}"]


def test_emails_in_other_scripts(spark):
    emails = ["иван@example.com", "李@example.cn", "Ωμέγα.ñandú@example.com", "ሰላም@example.com"]
    out = replaced(spark, emails + [f"({emails[0]})"])
    for old, new in zip(emails, out):
        assert new != old and new.split("@")[1] == old.split("@")[1]
    assert re.fullmatch("[а-я]{4}@.*", out[0]) and out[4] == f"({out[0]})"


def test_slash_dates_stay_apart(spark):
    days = [dt.date(year, 1, 1) + dt.timedelta(n) for year in (2000, 2001) for n in range(365)]
    values = sorted({d.strftime(f) for d in days for f in ("%d/%m/%Y", "%m/%d/%Y")})
    out = replaced(spark, values)
    assert len(set(out)) == len(values)
    for old, new in zip(values, out):
        late = [int(value[3:5]) > 12 for value in (old, new)]
        assert late[0] == late[1]
        dt.datetime.strptime(new, "%m/%d/%Y" if late[1] else "%d/%m/%Y")


def account_is_valid(value):
    text = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def test_accounts_addresses_telephones_and_long_secrets(spark):
    accounts = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO9386011117947"]
    others = ["2001:db8:85a3:0:0:8a2e:370:7334", "fe80::1ff:fe23:4567:890a", "030 12345678", "(030) 1234-5678",
              "07911 123456", "01 23 45 67 89", "0123456789abcdef" * 10]
    stay = ["at 12:30:45", "std::vector", "a::b", "DE88 3704 0044 0532 0130 00", "from 05 2000 on", "3:2"]
    out = replaced(spark, accounts + others + stay)
    for old, new in zip(accounts + others, out):
        assert new != old and re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", new))) == \
            re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", old)))
    for old, new in zip(accounts, out):
        assert account_is_valid(old) and account_is_valid(new) and new[:2] == old[:2]
    assert out[len(accounts + others):] == stay
    card = replaced(spark, ["4111 1111 1111 1111"])[0]
    assert replaced(spark, ["ID12 4111 1111 1111 1111"]) == [f"ID12 {card}"]


def test_runs_without_a_key_share_none(spark):
    assert pseudonym_key(spark) != pseudonym_key(spark)
