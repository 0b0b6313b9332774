-- uses: updated_raw_credits
FROM @over(name_entries, raw_credits = updated_raw_credits)
