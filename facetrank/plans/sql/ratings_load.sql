-- uses: typed_ratings
SELECT * EXCLUDE (raw) FROM typed_ratings
