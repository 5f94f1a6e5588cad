from dispatchlens.cli import main

main()
