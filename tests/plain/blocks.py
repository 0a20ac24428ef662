"""Reference implementation of greedy line packing into size-limited blocks."""

from itertools import batched


def pack(lines, max_chars):
    blocks, can_append = [], False
    for line in lines:
        if can_append and len(joined := f"{blocks[-1]}\n{line}") <= max_chars:
            blocks[-1] = joined
        else:
            blocks += map("".join, batched(line, max_chars))
            can_append = len(line) <= max_chars
    return blocks
