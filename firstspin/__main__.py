from firstspin.cli import main

main()
