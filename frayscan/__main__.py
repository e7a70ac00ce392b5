from frayscan.cli import main

main()
