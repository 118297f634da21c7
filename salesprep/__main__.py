from salesprep.cli import main

main()
