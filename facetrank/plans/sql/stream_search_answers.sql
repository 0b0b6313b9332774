-- uses: search_batch_top_k
FROM search_batch_top_k
