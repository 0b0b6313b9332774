-- uses: matched_candidates
FROM @over(scored_contenders, contenders = matched_candidates)
