"""Naive reference implementations of the operators, shared by several tests."""

import re

import xxhash


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def find_connected_components(fingerprints, radius):
    """Map each distinct fingerprint to its connected component, linking pairs within Hamming distance ``radius``."""
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left in components:
        for right in components:
            if (left ^ right).bit_count() <= radius and components[
                left
            ] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components


def component_ids(fingerprints_by_doc, radius=2):
    components = find_connected_components(fingerprints_by_doc.values(), radius)
    min_doc_ids = {}
    return {
        doc_id: min_doc_ids.setdefault(min(components[fingerprint]), doc_id)
        for doc_id, fingerprint in sorted(fingerprints_by_doc.items())
    }


def tokens(text):
    return re.findall(r"[^\W_]+", (text or "").lower())
