"""Column expressions built from Spark SQL built-ins only."""

from sparkmart.functions.time import in_buckets, in_range, ntz, trunc_ntz, closed_range
from sparkmart.functions.documents import obj, get
from sparkmart.functions.trips import rider_age, is_weekend, register_functions
from sparkmart.functions.text import normalize_sql_text
from sparkmart.functions.masking import mask, tag, mask_tagged, PRIVILEGED_ROLES

__all__ = [
    "in_buckets", "in_range", "ntz", "trunc_ntz", "closed_range", "obj", "get",
     "rider_age", "is_weekend", "register_functions",
    "normalize_sql_text", "mask", "tag", "mask_tagged", "PRIVILEGED_ROLES",
]
