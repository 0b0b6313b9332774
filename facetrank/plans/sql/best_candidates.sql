-- uses: matched_candidates
FROM @over(best_contenders, contenders = matched_candidates)
