from scoreduel.cli import main

main()
