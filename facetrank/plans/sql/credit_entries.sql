-- uses: listed_credits
FROM listed_credits WHERE movieId IS NOT NULL AND personId IS NOT NULL AND name IS NOT NULL
