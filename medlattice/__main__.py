from medlattice.cli import main

main()
