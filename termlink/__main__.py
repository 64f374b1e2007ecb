from termlink.cli import main

main()
