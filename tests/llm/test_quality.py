"""Boilerplate lines by the number of distinct documents that have them, on made-up pages."""

from __future__ import annotations

import pytest

from tidewater.llm import quality


@pytest.mark.parametrize("most_lines_sent", [0, 1_000_000])
def test_pages_lose_their_menu_and_copies_keep_their_lines(spark, monkeypatch, most_lines_sent):
    monkeypatch.setattr(quality, "MOST_LINES_SENT", most_lines_sent)
    menu = [f"menu {n}" for n in range(12)]
    own = lambda k: [f"own {k} {n}" for n in range(10)]
    # More menu than own lines; edited copies of one long text; exactly as many documents as a line may have.
    pages = [("pages", menu + own(k), own(k)) for k in range(300)]
    text = [f"line {n}" for n in range(100)]
    copies = [(None, lines, lines) for k in range(2000) for lines in [[f"edit {k} {n}" if (n + k) % 10 == 0 else line for n, line in enumerate(text)]]]
    few = [("few", ["banner", f"page {k}", f"more {k}"], ["banner", f"page {k}", f"more {k}"]) for k in range(100)]
    expected = [(host, "\n".join(lines), "\n".join(left)) for host, lines, left in pages + copies + few]
    docs = spark.createDataFrame([(k, text, host) for k, (host, text, _) in enumerate(expected)], "doc_id long, text string, source string")
    found = {r.doc_id: r.clean_text for r in quality.rate_documents(docs).collect()}
    wrong = [k for k, (_, _, left) in enumerate(expected) if found[k] != left]
    assert not wrong
