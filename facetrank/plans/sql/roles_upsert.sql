-- uses: updated_raw_credits
FROM @over(roles_flatten, raw_credits = updated_raw_credits)
