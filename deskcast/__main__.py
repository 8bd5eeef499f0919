from deskcast.cli import main

main()
