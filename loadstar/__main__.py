from loadstar.cli import main

main()
