"""A worker keeps the pieces of text of one job at a time."""

from __future__ import annotations

from anchorage.llm.text_cache import TextCache


def test_the_cache_in_use_empties_the_one_before():
    first, second = TextCache(), TextCache()
    for word in first.missing({"a", "b"}):
        first[word] = word.upper()
    assert first.missing({"a", "c"}) == {"c"}
    assert second.missing({"a"}) == {"a"} and not first
    assert first.missing({"a"}) == {"a"}


def test_a_full_cache_starts_anew():
    cache = TextCache(max_bytes=400)
    for word in cache.missing({"a", "b"}):
        cache[word] = word
    assert cache.missing({"a", "c"}) == {"a", "c"} and not cache
