"""A process that identifies languages holds the tables of one set of samples at a time. The texts are made up for the tests."""

from __future__ import annotations

import weakref

from steward.llm import language


def test_the_parser_before_goes_first(monkeypatch):
    held = weakref.WeakSet()
    most = []

    class Counted(language.CrossParser):
        def __init__(self, samples):
            held.add(self)
            most.append(len(held))
            super().__init__(samples)

    monkeypatch.setattr(language, "CrossParser", Counted)
    for word in ("tree", "house", "river"):
        samples = (("aa", f"a {word} by the road"), ("bb", "zwölf große Boxkämpfer"))
        assert language._parser(samples).predict([f"the {word}", "große Boxen"])[0] == ["aa", "bb"]
        assert language._parser(samples) is language._parser(samples)
    assert most == [1, 1, 1]
