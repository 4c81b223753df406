"""Column expressions used across the jobs."""

from bagspark.functions.annotations import (AGE_BOUNDS, COUNT_BOUNDS, DEFAULT_AS_OF, age_years,
                                            gender_flag, parse_birth_date, scale_fixed)
from bagspark.functions.arrays import argmax, expand_array, fuse, top_two_positions
from bagspark.functions.hashing import hash_bit, hash_bucket, seeded_hash
from bagspark.functions.paths import (bag_from_path, bag_name, bag_number, cohort_from_path,
                                      has_full_pixels, is_candidate_image, is_colour_image,
                                      path_segment)

__all__ = [
    "AGE_BOUNDS", "COUNT_BOUNDS", "DEFAULT_AS_OF", "age_years", "argmax", "bag_from_path",
    "bag_name", "bag_number", "cohort_from_path", "expand_array", "fuse", "gender_flag",
    "has_full_pixels", "hash_bit", "hash_bucket", "is_candidate_image", "is_colour_image",
    "parse_birth_date", "path_segment", "scale_fixed", "seeded_hash", "top_two_positions",
]
