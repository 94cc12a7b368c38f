"""Pure-Python reference implementation of the manifest's Merkle trees, built bottom-up."""

from hashlib import sha256

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def sha256_hex(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    return sha256_hex(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in FIELDS
        )
    )


def build_merkle_tree(nodes, arity):
    indices, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for proof, index in zip(proofs, indices):
            group, offset = groups[index // arity], index % arity
            proof.append(
                {
                    "before": "".join(group[:offset]),
                    "after": "".join(group[offset + 1 :]),
                }
            )
        nodes, indices = [sha256_hex(*group) for group in groups], [
            index // arity for index in indices
        ]
    return nodes[0], proofs


def compute_root_from_proof(node, proof):
    for step in proof:
        node = sha256_hex(step["before"], node, step["after"])
    return node


def build_reference_manifest(rows, arity=16):
    """Return the Merkle root and a mapping of leaf hash -> (subroot, proof) for the first occurrence of each hash."""
    subroots, proofs_per_source = [], []
    for source in sorted(
        {row["source"] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    ):
        keyed_leaves = [
            (row["doc_id"] is not None, row["doc_id"], compute_leaf_hash(row))
            for row in rows
            if row["source"] == source
        ]
        leaves = [leaf for *_, leaf in sorted(keyed_leaves)]
        subroot, proofs = build_merkle_tree(leaves, arity)
        subroots.append(subroot)
        proofs_per_source.append(list(zip(leaves, proofs)))
    root, subroot_proofs = build_merkle_tree(subroots, arity)
    subtrees = zip(subroots, subroot_proofs, proofs_per_source)
    return root, {
        leaf: (subroot, proof + subroot_proof)
        for subroot, subroot_proof, leaf_proofs in subtrees
        for leaf, proof in reversed(leaf_proofs)
    }
