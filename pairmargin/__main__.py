from pairmargin.cli import main

main()
