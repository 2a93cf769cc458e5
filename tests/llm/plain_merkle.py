"""Pure-Python reference implementation of the Merkle manifest, built level by level."""

import hashlib


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(document):
    """Return the leaf hash of a document, given as a tuple in table column order."""
    doc_id, text, lang, source, n_chars = document
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def tree(leaves):
    """Return the root hash and each leaf's inclusion proof, as (left, right) sibling hashes per level."""
    level, proofs = leaves, [[] for _ in leaves]
    while len(level) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index >> len(proof)
            proof.append(
                (level[node_index - 1], "")
                if node_index % 2
                else ("", "".join(level[node_index + 1 : node_index + 2]))
            )
        level = [digest(*level[start : start + 2]) for start in range(0, len(level), 2)]
    return level[0], proofs


def fold(node_hash, proof):
    for left, right in proof:
        node_hash = digest(left, node_hash, right)
    return node_hash


def manifest(documents):
    """Return the root hash and a (document, shard root, inclusion proof) tuple for each document."""
    langs = sorted(
        {row[2] for row in documents},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_documents = sorted(
        documents, key=lambda row: (row[0] is not None, row[0] or 0, leaf(row))
    )
    shards = [[row for row in sorted_documents if row[2] == lang] for lang in langs]
    shard_trees = [tree(list(map(leaf, shard))) for shard in shards]
    root, shard_proofs = tree([subroot for subroot, _ in shard_trees])
    shard_entries = zip(shards, shard_trees, shard_proofs)
    return root, [
        (row, subroot, proof + shard_proof)
        for rows, (subroot, proofs), shard_proof in shard_entries
        for row, proof in zip(rows, proofs)
    ]
