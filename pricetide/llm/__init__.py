"""Text preprocessing for language model training: filtering, deduplication, redaction, tokenization and packing.

Nothing else in the library depends on this package. `queries` provides a ready-to-run query for each operator.
"""

from pricetide.session import register_pickle_by_value

register_pickle_by_value(__name__)
