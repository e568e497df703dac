from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from viewtide.llm import bwt

STRINGS = st.lists(
    st.lists(st.sampled_from(b"\x00\nab\xff"), max_size=12).map(bytes),
    min_size=1,
    max_size=4,
)
SHARDS = st.lists(STRINGS, min_size=1, max_size=4)


def sorted_suffixes(strings):
    return sorted(
        (text[start:], string_id, start)
        for string_id, text in enumerate(strings)
        for start in range(len(text) + 1)
    )


def test_transform_matches_textbook_example():
    assert (
        bytes(
            symbol - 1 if symbol else ord("$") for symbol in bwt.transform([b"banana"])
        )
        == b"annb$aa"
    )


@given(SHARDS)
@settings(deadline=None)
def test_merge_matches_full_suffix_sort(shards):
    strings = [text for shard in shards for text in shard]
    transforms = [bwt.transform(shard) for shard in shards]
    merged = bwt.merge_transforms(transforms, depth=13)
    suffixes = sorted_suffixes(strings)

    assert merged.symbols.tolist() == [
        strings[string_id][start - 1] + 1 if start else 0
        for _, string_id, start in suffixes
    ]
    lcp_lengths = [
        len(commonprefix([previous[0], current[0]]))
        for previous, current in zip(suffixes, suffixes[1:])
    ]
    assert merged.common_prefixes.tolist() == [0, *lcp_lengths]
    locations = np.column_stack(bwt.locate_suffixes(transforms))[merged.interleave]
    assert locations.tolist() == [
        [string_id, len(suffix)] for suffix, string_id, _ in suffixes
    ]


@given(SHARDS, st.integers(1, 4))
@settings(deadline=None)
def test_depth_limited_merge_finds_repeated_intervals(shards, length):
    strings = [text for shard in shards for text in shard]
    transforms = [bwt.transform(shard) for shard in shards]
    rows, intervals = bwt.repeated_intervals(
        bwt.merge_transforms(transforms, length), length
    )
    actual = [
        strings[string_id][-suffix_length:][:length]
        for string_id, suffix_length in np.column_stack(
            bwt.locate_suffixes(transforms)
        )[rows]
    ]

    windows = [
        suffix[:length]
        for suffix, *_ in sorted_suffixes(strings)
        if len(suffix) >= length
    ]
    assert actual == [window for window in windows if windows.count(window) > 1]
    assert len(set(zip(actual, intervals))) == len(set(actual)) == len(set(intervals))
