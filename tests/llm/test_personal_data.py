"""Personal data in long and odd texts. All addresses and numbers are made up for these tests."""

from __future__ import annotations

import re
import time

import pytest

from fieldlake.llm import personal_data
from fieldlake.llm.personal_data import STEP, all_spans, default_model, labelled_texts, model_spans, pattern_spans


def test_reading_some_windows_finds_what_reading_all_does(monkeypatch):
    filler = "the quiet river bends behind an old mill and a row of trees "
    address = "anna @ " + "mathematics-department-of-the-northern-" * 2 + "college.example"
    texts = [(filler * 5)[:at] + " " + address + " " + filler * 3 for at in range(100, 100 + STEP, 7)]
    texts += [" ".join(labelled_texts(40, seed)[0]) for seed in (1, 2)] + ["", "a", filler * 9]
    some = model_spans(texts, default_model())
    monkeypatch.setattr(personal_data, "_windows", lambda text: set(range(personal_data._last_window(text) + 1)))
    assert some == model_spans(texts, default_model())
    assert any(some)


@pytest.mark.parametrize("text", [
    "host 10.0.0.256 is down", "card 4111 1111 1111 1112 was refused", "ISBN 978-0-306-40615-7 is out of print",
    "see 0-3064-0615-2 there"])
def test_what_the_checks_reject_is_not_added_back(text):
    for shift in range(0, 2 * STEP, 5):
        assert all_spans(["so " * shift + text], default_model()) == [([], [])]


def test_each_kind_is_found_at_every_place_of_a_window():
    for kind, own in (("email", "ab.cd@river.org"), ("ip", "10.20.30.40"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199")):
        for shift in range(STEP + 1):
            text = "x" * (60 + shift) + " " + own + " and more words follow here " * 4
            start = 61 + shift
            assert (kind, start, start + len(own)) in all_spans([text], default_model())[0][1]


def test_ip_pattern_finds_what_a_plain_one_does():
    plain = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for text in ("1.2.3.4.5.6.7.8", "1.2.3", "12.3.4.5a6.7.8.9.", "1..2.3.4.5", "007.1.2.3 9.9.9.9"):
        assert [m.span() for m in plain.finditer(text)] == [m.span() for m in personal_data.PATTERNS["ip"].finditer(text)]


@pytest.mark.parametrize("text", ["7" * 1_000_000, "+1(" * 300_000, "a@" * 300_000, "1." * 300_000])
def test_long_runs_take_linear_time(text):
    began = time.process_time()
    pattern_spans(text)
    assert time.process_time() - began < 5
