-- The labelled vectors that tuning works on.
SELECT sk_id_curr, target, features FROM {frozen_vectors} WHERE target IS NOT NULL
