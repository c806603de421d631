"""Training data augmentation that helps the PII tagger generalize beyond the regex patterns.

Trained on pattern matches alone, the tagger would learn only formats the patterns already detect and
would flag any long number as PII. Each match is therefore also replaced, in its original context, with
another format of the same kind and with a non-PII number.
"""

import random

# Number format templates. The tagger encodes all digits identically, so 0 represents any digit.
_PII_FORMATS = {
    "phone": ("(000) 000-0000", "000-000-0000", "000.000.0000", "+00 00 0000 0000"),
    "card": ("0000 0000 0000 0000", "0000-0000-0000-0000", "0000 000000 00000"),
}
# Dates, times, years, amounts and versions.
_NON_PII_FORMATS = (
    "0000-00-00",
    "00.00.0000",
    "00/00/0000",
    "0000-00-00 00:00:00",
    "0000-0000",
    "0000, 0000, 0000",
    "(0000)",
    "0,000,000.00",
    "00000000",
    "0.0000000",
    "0.00.0",
)
# Replacements for "@" and "." used to hide addresses from scrapers.
_OBFUSCATIONS = {
    "email": ("@", (" [at] ", "[at]", " (at) ", "(at)")),
    "ip": (".", ("[.]",)),
}


def generate_pii_variant(kind: str, matched_text: str, rng: random.Random) -> str:
    """Return PII of the same kind in a format that the patterns miss or the corpus may lack."""
    if kind in _PII_FORMATS:
        return rng.choice(_PII_FORMATS[kind])
    separator, replacements = _OBFUSCATIONS[kind]
    return matched_text.replace(separator, rng.choice(replacements))


def generate_non_pii_number(rng: random.Random) -> str:
    """Return a non-PII number to use as a negative example."""
    return rng.choice(_NON_PII_FORMATS)
