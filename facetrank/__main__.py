from facetrank.cli import main

main()
