-- uses: valid_ratings
SELECT DISTINCT * FROM valid_ratings
