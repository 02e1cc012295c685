"""The manifest against trees hashed level by level."""

import hashlib
from itertools import groupby

import pytest

from kinsight.llm import manifest as m


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(digests):
    """The root, and for each leaf its siblings from the leaf up."""
    siblings, places = [[] for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, at in enumerate(places):
            run = digests[at // 3 * 3:at // 3 * 3 + 3]
            siblings[i] += run[:at % 3] + run[at % 3 + 1:]
            places[i] = at // 3
        digests = [sha("".join(digests[a:a + 3])) for a in range(0, len(digests), 3)]
    return digests[0], siblings


def leaf(row):
    values = [row.doc_id, row.source, row.lang, row.n_chars, row.text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_manifest(rows):
    def source(row):
        return row.source is not None, (row.source or "").encode()

    rows = sorted(rows, key=lambda r: (source(r), r.doc_id is not None, r.doc_id or 0, leaf(r)))
    trees = [[leaf(r) for r in group] for _, group in groupby(rows, source)]
    subroots = [plain_tree(leaves)[0] for leaves in trees]
    root, above = plain_tree(subroots)
    return sorted((digest, subroot, root, sha("".join(siblings + up))) for leaves, subroot, up in zip(trees, subroots, above)
                  for digest, siblings in zip(leaves, plain_tree(leaves)[1]))


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 26, 27, 28, 100])
def test_log_positions(leaves):
    levels = m.levels_of(leaves, True)
    log = list(m.appended([sha(str(i)) for i in range(leaves)], levels))
    nodes = [sha(str(i)) for i in range(leaves)]
    seen = 0
    for level in range(levels + 1):
        assert [log[m.log_position(level, n, leaves)] for n in range(len(nodes))] == nodes
        seen += len(nodes)
        nodes = [sha("".join(nodes[a:a + 3])) for a in range(0, len(nodes), 3)]
    assert seen == len(log)
