from runloom.cli import main

main()
