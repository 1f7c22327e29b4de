"""Column expressions shared by the operators."""

from keyflow.functions.hashing import bloom_bucket, java_string_hash, java_string_hash_batched
from keyflow.functions.text import field_list, is_blank, parse_decimal

__all__ = ["bloom_bucket", "java_string_hash", "java_string_hash_batched", "field_list", "is_blank", "parse_decimal"]
